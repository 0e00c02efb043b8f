"""Simulate live lookups by replaying a service's recorded replies.

Rate limiting, retries, parsing and saving all run as they would against the real service. Only the
call itself is stubbed: each attempt receives the next recorded reply for its request.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, expr, sort_array, struct

from earshot.lookups.kinds import Lookup
from earshot.lookups.live import LiveService
from earshot.lookups.policies import ServicePolicy
from earshot.operators.ordering import top_per_group
from earshot.session import register_pickle_by_value

# Per-lookup join key between requests and recorded replies, and the fallback when replies run out.
_REPLAY_KEY_EXPRS = {
    "catalog": "lookup_key",
    "features": "explode(array_distinct(requested_ids))",
    "tags": "array(lower(artist_name), lower(track_name))",
}
_NO_RESPONSE = {"http_status": None, "error_text": "no answer"}


def _next_reply(request: dict) -> dict:
    return request["replies"].pop(0) if request["replies"] else _NO_RESPONSE


class SimulatedService(LiveService):
    """A live service that serves calls from a reply log in ``reply_id`` order.

    Tracks may be batched differently than when they were recorded, so each gets its own request.
    A batch of these requests counts as one call against the rate limit, as with the real service.
    """

    def __init__(
        self, lookup: Lookup, reply_log: DataFrame, policy: ServicePolicy | None = None
    ):
        super().__init__(lookup, _next_reply, policy)
        self._requests_per_call = self.policy.batch_size
        self._log = reply_log.select(*lookup.reply_schema)
        self._subject = expr(_REPLAY_KEY_EXPRS[lookup.name]).alias("subject")

    def ask(self, requests: DataFrame) -> DataFrame:
        keyed_requests = requests.select("*", self._subject)
        if "requested_ids" in keyed_requests.columns:
            keyed_requests = keyed_requests.withColumn(
                "requested_ids", array("subject")
            )
        reply_cols = [
            name for name in self._log.columns if name not in requests.columns
        ]
        matched = self._log.select(self._subject, *reply_cols).join(
            keyed_requests, "subject", "left_semi"
        )
        attempts = top_per_group(
            matched.distinct(),
            ["subject"],
            ["reply_id"],
            self.policy.max_attempts,
            "attempt",
        )
        sorted_replies = sort_array(collect_list(struct(*reply_cols))).alias("replies")
        return super().ask(
            keyed_requests.join(
                attempts.groupBy("subject").agg(sorted_replies), "subject", "left"
            )
        )


register_pickle_by_value(__name__)
