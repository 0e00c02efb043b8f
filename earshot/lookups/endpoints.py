"""HTTP calls for :class:`~earshot.lookups.live.LiveService`, configured by URL templates.

Templates use request columns as placeholders, such as ``https://host/tracks/{lookup_key}``.
"""

import base64
import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from earshot.lookups.policies import OK
from earshot.session import register_pickle_by_value

TIMEOUT_SECONDS = 30
_TOKEN_MARGIN_SECONDS = 60

Send = Callable[[Request], tuple[int, str]]


def send_request(request: Request) -> tuple[int, str]:
    """Send a request and return the response status and body. Raises if there is no response."""
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


def fill_template(template: str, request: Mapping) -> str:
    """Build the URL for a request. Values are URL-encoded, and lists are joined with commas."""

    def url_encode(value: str | list[str] | None) -> str:
        items = value if isinstance(value, list) else [value or ""]
        return ",".join(quote(item, safe="") for item in items)

    return template.format_map(
        {name: url_encode(value) for name, value in request.items()}
    )


@dataclass
class ClientCredentials:
    """OAuth 2 client credentials. Each worker fetches a token and renews it before it expires."""

    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    _token: str = field(default="", init=False, repr=False)
    _renew_at: float = field(default=0.0, init=False, repr=False)

    def header(self, send: Send) -> str:
        if time.time() >= self._renew_at:
            basic_auth = base64.b64encode(
                f"{self.client_id}:{self.client_secret}".encode()
            ).decode()
            form = b"grant_type=client_credentials"
            status, body = send(
                Request(self.token_url, form, {"Authorization": f"Basic {basic_auth}"})
            )
            if status != OK:
                raise PermissionError(
                    f"The token request was answered with status {status}."
                )
            token_response = json.loads(body)
            self._token = token_response["access_token"]
            self._renew_at = (
                time.time() + token_response["expires_in"] - _TOKEN_MARGIN_SECONDS
            )
        return f"Bearer {self._token}"


@dataclass
class JsonEndpoint:
    """A GET endpoint that returns the raw status and body, for the catalog and feature services."""

    url: str = field(repr=False)
    credentials: ClientCredentials | None = None
    send: Send = send_request

    def __call__(self, request: Mapping) -> dict:
        headers = {"Accept": "application/json"}
        if self.credentials:
            headers["Authorization"] = self.credentials.header(self.send)
        status, body = self.send(
            Request(fill_template(self.url, request), headers=headers)
        )
        return {"http_status": status, "body": body}


@dataclass
class TagEndpoint:
    """The tag service endpoint, with separate URLs for track tags and artist tags.

    ``list_path`` is the JSON path to the tag list, and ``weight_member`` is a tag's weight field.
    A response containing ``error_member`` is a failure, with that field as its error message.
    """

    track_url: str = field(repr=False)
    artist_url: str = field(repr=False)
    list_path: Sequence[str] = ("tags",)
    weight_member: str = "weight"
    error_member: str = "message"
    send: Send = send_request

    def __call__(self, request: Mapping) -> dict:
        template = self.artist_url if request["track_name"] is None else self.track_url
        status, body = self.send(Request(fill_template(template, request)))
        payload = json.loads(body)
        if status != OK or self.error_member in payload:
            return {
                "error_text": str(payload.get(self.error_member, f"status {status}"))
            }
        for key in self.list_path:
            payload = payload[key]
        tags = [
            {"name": t.get("name"), "weight": str(t.get(self.weight_member))}
            for t in payload
        ]
        return {"error_text": None, "tags": tags}


register_pickle_by_value(__name__)
