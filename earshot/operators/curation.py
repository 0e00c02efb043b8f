"""Reports for maintaining the genre vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from earshot.functions.planning import typed_literal
from earshot.functions.text import null_to_empty_array
from earshot.operators.genres import mapped_bucket, classify_tag
from earshot.operators.joins import splittable_join
from earshot.vocabulary import Vocabulary


def tag_verdicts(tag_cache: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each lowercased tag with its usage counts, matching keywords and classification."""
    all_tags = concat(
        null_to_empty_array("track_tags"), null_to_empty_array("artist_tags")
    )
    is_track_tag = col("place") < col("track_tag_count")
    keywords = typed_literal(sorted(vocabulary.keywords), "array<string>")
    return (
        tag_cache.select(
            size(null_to_empty_array("track_tags")).alias("track_tag_count"),
            posexplode(all_tags).alias("place", "tag"),
        )
        .filter(col("tag").isNotNull())
        .groupBy(lower("tag").alias("tag"))
        .agg(
            count_if(is_track_tag).alias("track_uses"),
            count_if(~is_track_tag).alias("artist_uses"),
        )
        .withColumn(
            "keywords", F.filter(keywords, lambda keyword: col("tag").contains(keyword))
        )
        .withColumn("verdict", classify_tag(col("tag"), vocabulary))
    )


def suggest_buckets(valid_tags: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each unmapped genre, suggest the most common bucket among its tracks and artists."""
    entity_key = ["tag_level", "entity_id"]
    tags = valid_tags.withColumn("bucket", mapped_bucket("genre", vocabulary))
    entity_buckets = tags.groupBy(*entity_key).agg(
        collect_set("bucket").alias("buckets")
    )
    unmapped = tags.filter(isnull("bucket")).drop("bucket")
    # Append a null bucket to every entity so that the same aggregation also counts the entities.
    exploded_bucket = explode(array_append("buckets", lit(None).cast("string"))).alias(
        "bucket"
    )
    sort_key = struct((-col("count")).alias("against"), "bucket")
    top_bucket = F.min(when(col("bucket").isNotNull(), sort_key))
    return (
        splittable_join(unmapped, entity_buckets, entity_key)
        .select("genre", exploded_bucket)
        .groupBy("genre", "bucket")
        .count()
        .groupBy("genre")
        .agg(
            F.max("count").alias("entities"),
            top_bucket["bucket"].alias("suggested_bucket"),
            coalesce(-top_bucket["against"], lit(0)).alias("votes"),
        )
    )
