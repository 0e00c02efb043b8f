"""Calling a real service from many tasks within one shared rate limit."""

import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.lookups.kinds import Lookup
from earshot.lookups.policies import BUSY_STATUSES, NO_SUCH_NAME_ERRORS, ServicePolicy
from earshot.schemas import to_ddl
from earshot.session import register_pickle_by_value
from earshot.sources.scratch import Scratch

Call = Callable[[dict], dict]

# Each task numbers its replies within a range of this size.
_REPLIES_PER_WORKER = 1 << 40


class LiveService:
    """A :class:`~earshot.lookups.services.Service` that makes one call per request and attempt.

    ``call`` gets a request's columns as a dict and returns the reply's. If it raises, that is
    logged as a call without an answer, so one bad key never stops a pass. The requests are dealt
    to ``policy.workers`` tasks, each of which keeps to an equal share of the rate limit.
    """

    def __init__(self, lookup: Lookup, call: Call, policy: ServicePolicy | None = None):
        self._call = call
        self._log_schema = lookup.reply_schema
        self._logs: list[Scratch] = []
        self.policy = policy or lookup.policy
        self._requests_per_call = 1

    def instalments(self, keys: int) -> int:
        return math.ceil(keys / self.policy.keys_per_save)

    def ask(self, requests: DataFrame) -> DataFrame:
        """The replies, stored before they are returned so that no later action calls again."""
        schema = StructType.fromDDL(to_ddl(self._log_schema))
        work = partial(
            _fetch_replies,
            self._call,
            self.policy,
            self._requests_per_call,
            to_arrow_schema(schema),
        )
        self._logs.append(scratch := Scratch(requests.sparkSession))
        return scratch.keep(
            requests.repartition(self.policy.workers).mapInArrow(work, schema)
        )

    def release(self) -> None:
        while self._logs:
            self._logs.pop().remove()


class RateLimitedCaller:
    """One worker's paced calls, with growing waits between the attempts at a request."""

    def __init__(self, call: Call, policy: ServicePolicy, clock=time):
        self._call = call
        self._policy = policy
        self._clock = clock
        self._interval = policy.workers / policy.calls_per_second
        self._next_call = 0.0

    def attempts(self, request: dict) -> Iterator[dict]:
        """The reply to each attempt, up to the first that is final."""
        return (reply for _, reply in self.joint_attempts([request]))

    def joint_attempts(self, requests: list[dict]) -> Iterator[tuple[dict, dict]]:
        """The same, each with its request, for requests that share one call and its retries."""
        for attempt in range(1, self._policy.max_attempts + 1):
            self.wait_for_turn()
            self._next_call = self._clock.monotonic() + self._interval
            answered = [(request, self._reply(request)) for request in requests]
            yield from answered
            requests = [
                request for request, reply in answered if self._worth_retrying(reply)
            ]
            if not requests:
                return
            after_wait = self._clock.monotonic() + self._policy.wait_after(attempt)
            self._next_call = max(self._next_call, after_wait)

    def wait_for_turn(self) -> None:
        """Sleep until the next call is allowed."""
        self._clock.sleep(max(0.0, self._next_call - self._clock.monotonic()))

    def _reply(self, request: dict) -> dict:
        try:
            return self._call(request)
        except Exception as error:
            # The error's text is left out, as it may hold a URL with a secret.
            logging.getLogger(__name__).warning(
                "A call failed with %s.", type(error).__name__
            )
            return {"http_status": None, "error_text": "no answer"}

    def _worth_retrying(self, reply: dict) -> bool:
        if "http_status" in reply:
            status = reply["http_status"]
            return (
                self._policy.retry_silence
                if status is None
                else status in BUSY_STATUSES
            )
        error = reply.get("error_text")
        return error is not None and not any(
            text in error.lower() for text in NO_SUCH_NAME_ERRORS
        )


def _fetch_replies(
    call: Call,
    policy: ServicePolicy,
    per_call: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    caller = RateLimitedCaller(call, policy)
    reply_ids = count(TaskContext.get().partitionId() * _REPLIES_PER_WORKER)
    for batch in batches:
        requests = batch.to_pylist()
        log = [
            {**reply, **request, "reply_id": next(reply_ids)}
            for first in range(0, len(requests), per_call)
            for request, reply in caller.joint_attempts(
                requests[first : first + per_call]
            )
        ]
        yield pa.RecordBatch.from_pylist(log, schema)
    # The next instalment's worker calls at once, so this one sits out its last pause.
    caller.wait_for_turn()


register_pickle_by_value(__name__)
