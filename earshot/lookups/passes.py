"""Run a resumable lookup pass that fetches cache misses and saves results incrementally."""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from earshot.lookups.cache import LookupCache
from earshot.lookups.services import Service
from earshot.operators.ordering import number_rows
from earshot.sources.scratch import Scratch, observe_metrics

logger = logging.getLogger(__name__)

_SAVES_BEFORE_COMPACTING = 8


@dataclass(frozen=True)
class PassReport:
    """Counts of required keys, cache hits and lookup outcomes for one pass."""

    service: str
    needed: int
    cached: int
    found: int = 0
    not_found: int = 0
    error: int = 0

    @property
    def not_asked(self) -> int:
        """Number of keys left for a later run because the pass was skipped or stopped early."""
        return self.needed - self.cached - self.found - self.not_found - self.error


def _split_pending_keys(
    pending: DataFrame,
    num_pending: int,
    num_chunks: int,
    cache: LookupCache,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Split the pending keys into equal chunks, least recently requested first.

    The keys are materialized once in that order, so reading a chunk skips the other chunks' pages.
    """
    if num_chunks == 1:
        yield pending
        return
    with_last_run = pending.join(cache.last_asked(), "lookup_key", "left")
    queue = number_rows(
        with_last_run, ["run", "lookup_key"], "turn", start=0, scratch=scratch
    )
    for i in range(num_chunks):
        start = num_pending * i // num_chunks
        end = num_pending * (i + 1) // num_chunks
        yield queue.filter(col("turn").between(start, end - 1)).select(*pending.columns)


def run_pass(
    tracks: DataFrame,
    cache: LookupCache,
    service: Service | None,
    *,
    retry_nulls: bool = False,
    min_saves: int = 1,
    max_saves: int | None = None,
) -> PassReport:
    """Look up the uncached keys of the deduplicated ``tracks``, unless ``service`` is None.

    Pending keys are processed in at least ``min_saves`` chunks, each committed before the next
    starts, so an interruption loses at most one chunk. ``max_saves`` caps the chunks processed,
    for example to stay within a daily quota. Keys that were never requested come first, then the
    least recently requested, so repeated capped runs cover every key before retrying any.
    ``retry_nulls`` also requests keys that are cached as null.
    """
    lookup = cache.lookup
    if service is not None:
        cache.compact(_SAVES_BEFORE_COMPACTING)
    entries = cache.entries()
    valid_entries = entries.filter(~lookup.is_null_entry()) if retry_nulls else entries
    keys, observation = observe_metrics(
        lookup.needed(tracks).join(
            valid_entries.select("lookup_key", lit(True).alias("cached")),
            "lookup_key",
            "left",
        ),
        needed=count("*"),
        cached=count("cached"),
    )
    outcomes = Counter()
    with Scratch(tracks.sparkSession) as scratch:
        pending = scratch.keep(keys.filter(isnull("cached")).drop("cached"))
        counts = observation.get
        num_pending = counts["needed"] - counts["cached"]
        if service is not None and num_pending:
            num_chunks = min(
                num_pending, max(min_saves, service.instalments(num_pending))
            )
            run_id = cache.last_run() + 1
            chunks = _split_pending_keys(
                pending, num_pending, num_chunks, cache, scratch
            )
            for chunk_no, chunk in enumerate(islice(chunks, max_saves), start=1):
                try:
                    results = lookup.resolve(chunk, num_pending // num_chunks, service)
                    outcomes.update(cache.save_results(results, run_id))
                finally:
                    service.release()
                logger.info(
                    "Saved %s instalment %d of %d.", lookup.name, chunk_no, num_chunks
                )
    report = PassReport(lookup.name, **counts, **outcomes)
    logger.info("%s", report)
    return report
