"""Batch size, retry and rate limit policies for the lookup services."""

from dataclasses import dataclass

from earshot.session import register_pickle_by_value

OK = 200
NOT_FOUND = 404

# Retryable HTTP status codes.
BUSY_STATUSES = (429, 500, 502, 503)

# A tag service error containing one of these substrings means "no tags" and is not retried.
NO_SUCH_NAME_ERRORS = ("not found", "invalid")


@dataclass(frozen=True)
class ServicePolicy:
    """Request limits for one service. ``calls_per_second`` is shared by all ``workers``."""

    batch_size: int
    max_attempts: int
    retry_silence: bool
    first_wait: float
    wait_factor: float
    calls_per_second: float
    workers: int
    keys_per_save: int

    def wait_after(self, attempt: int) -> float:
        """Return the backoff delay in seconds after the given failed attempt (1-based)."""
        return self.first_wait * self.wait_factor ** (attempt - 1)


CATALOG_POLICY = ServicePolicy(
    batch_size=1,
    max_attempts=5,
    retry_silence=False,
    first_wait=1,
    wait_factor=2,
    calls_per_second=1.5,
    workers=3,
    keys_per_save=100,
)
FEATURE_POLICY = ServicePolicy(
    batch_size=40,
    max_attempts=4,
    retry_silence=True,
    first_wait=3,
    wait_factor=3,
    calls_per_second=2,
    workers=1,
    keys_per_save=400,
)
TAG_POLICY = ServicePolicy(
    batch_size=1,
    max_attempts=3,
    retry_silence=True,
    first_wait=1,
    wait_factor=2,
    calls_per_second=4,
    workers=1,
    keys_per_save=100,
)

register_pickle_by_value(__name__)
