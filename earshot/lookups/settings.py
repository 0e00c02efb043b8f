"""Build live services from a JSON settings file."""

import json
import os
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from string import Template

from earshot.lookups.endpoints import ClientCredentials, JsonEndpoint, TagEndpoint
from earshot.lookups.kinds import LOOKUPS, TAGS, Lookup
from earshot.lookups.live import LiveService


def _substitute_env_vars(members: dict) -> dict:
    return {
        name: (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
        for name, value in members.items()
    }


def _build_service(lookup: Lookup, settings: Mapping) -> LiveService:
    endpoint_kwargs = dict(settings)
    policy = replace(lookup.policy, **endpoint_kwargs.pop("policy", {}))
    if "credentials" in endpoint_kwargs:
        endpoint_kwargs["credentials"] = ClientCredentials(
            **endpoint_kwargs["credentials"]
        )
    endpoint = (
        TagEndpoint(**endpoint_kwargs)
        if lookup is TAGS
        else JsonEndpoint(**endpoint_kwargs)
    )
    return LiveService(lookup, endpoint, policy)


def read_services(path: str) -> dict[str, LiveService]:
    """Build a service for each of ``catalog``, ``features`` and ``tags`` configured in the file.

    Each section holds the endpoint's fields and, under ``policy``, any overrides of the default
    limits. ``${NAME}`` expands to an environment variable, which keeps secrets out of the file.
    An unset variable raises an error.
    """
    config = json.loads(
        Path(path).read_text(encoding="utf-8"), object_hook=_substitute_env_vars
    )
    lookups = {lookup.name: lookup for lookup in LOOKUPS}
    return {
        name: _build_service(lookups[name], settings)
        for name, settings in config.items()
    }
