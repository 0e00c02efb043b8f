"""The lookup service protocol and implementations that replay recorded replies."""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lower

from earshot.operators.joins import splittable_join

_KEYS_PER_REPLAY = 250_000
_MAX_REPLAYS = 8


class Service(Protocol):
    """Interface for services that map a DataFrame of requests to a reply log.

    ==========  ===========================  ====================
    lookup      request columns              reply columns
    ==========  ===========================  ====================
    catalog     lookup_key                   http_status, body
    features    requested_ids                http_status, body
    tags        artist_name, track_name      error_text, tags
    ==========  ===========================  ====================

    The log has one row per attempt, with an increasing ``reply_id`` and both sets of columns.
    """

    def ask(self, requests: DataFrame) -> DataFrame:
        """Return the reply log for the given requests."""

    def instalments(self, num_keys: int) -> int:
        """Return how many chunks a pass should split ``num_keys`` into, saving after each."""

    def release(self) -> None:
        """Free the storage backing the logs returned so far. A pass calls this after saving."""


@dataclass(frozen=True)
class _RecordedService:
    """Base class for replay services. Each replay scans the full log, so chunks are kept few."""

    log: DataFrame

    def instalments(self, num_keys: int) -> int:
        return min(math.ceil(num_keys / _KEYS_PER_REPLAY), _MAX_REPLAYS)

    def release(self) -> None:
        """Do nothing, since replays are not materialized."""


class RecordedCatalog(_RecordedService):
    """Replay the recorded replies for each requested track ID."""

    def ask(self, requests: DataFrame) -> DataFrame:
        return splittable_join(self.log, requests, "lookup_key", "left_semi")


class RecordedFeatures(_RecordedService):
    """Replay every recorded reply whose request included one of the batch's track IDs."""

    def ask(self, requests: DataFrame) -> DataFrame:
        exploded_ids = explode("requested_ids").alias("track_id")
        matched = splittable_join(
            self.log.select("reply_id", exploded_ids),
            requests.select(exploded_ids),
            "track_id",
            "left_semi",
        )
        return splittable_join(
            self.log, matched.select("reply_id").distinct(), "reply_id"
        )


class RecordedTags(_RecordedService):
    """Replay the recorded replies that match on artist and track name, ignoring case."""

    def ask(self, requests: DataFrame) -> DataFrame:
        join_key = array(lower("artist_name"), lower("track_name"))
        matched = splittable_join(
            self.log.withColumn("names", join_key),
            requests.select(join_key.alias("names")),
            "names",
            "left_semi",
        )
        return matched.drop("names")
