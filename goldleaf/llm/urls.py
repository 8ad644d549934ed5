"""Allow and block lists of hosts and URL paths, for lists of any length.

A list entry covers its host, all subdomains, and every path that begins with
the entry's path. A URL is looked up under each key it could be listed by (one
for every host suffix and path length that occur in the list). A blocked Bloom
filter drops almost all keys that are not listed; the rest meet the list in an
exact join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.bloom import block_count, bloom_filter, possible_hits
from goldleaf.llm.tables import read_table

# A list of at most this many entries is sent to every task for the exact join.
BROADCAST_ENTRIES = 100_000

# host, path, verdict
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, entries: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The pages' columns and host, path, rule and verdict of each URL.

    ``entries`` has host, path and verdict. The longest fitting entry decides;
    of equally long ones the one with the longer host, and of an entry listed
    with two verdicts the greater verdict (block before allow). A URL that
    nothing fits gets ``otherwise`` and a null rule; so do a null URL and one
    without ``://``, whose host and path are empty. Existing columns called
    host, path, rule or verdict are replaced. Repeated pages stay repeated.
    An empty list fits nothing. Entries with a null field are left out.
    """
    entries = (
        entries.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.concat(lower_ascii(F.col("host")), "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"), F.first(F.length("host")).alias("host_length"),
             F.first(F.size(F.split("host", r"\."))).alias("labels"), F.first(F.length("path")).alias("path_length"))
    )
    count = entries.count()
    blocks = block_count(count)
    # Host depths and path lengths that occur: as many as URLs are long at most, however long the list is.
    shapes = entries.select("labels", "path_length").distinct().collect()
    keys = [
        F.when(
            (F.size(F.split("_host", r"\.")) >= s.labels) & (F.length("_path") >= s.path_length),
            F.concat(F.substring_index("_host", ".", -s.labels), F.substring("_path", 1, s.path_length)),
        )
        for s in shapes
    ]
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
    candidates = urls.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path")).select(
        "_url", F.explode(F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")).alias("key")
    )
    hits = possible_hits(candidates, "key", bloom_filter(entries, "key", blocks), blocks)
    listed = F.broadcast(entries) if count <= BROADCAST_ENTRIES else entries
    best = (
        hits.join(listed, "key")
        .groupBy("_url")
        .agg(F.max(F.struct(F.length("key").alias("n"), "host_length", "key", "verdict")).alias("_best"))
    )
    kept = pages.drop(*({"host", "path", "rule", "verdict"} - {url}))
    return kept.join(best, F.col(url) == F.col("_url"), "left").select(
        *kept.columns,
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.col("_best.key").alias("rule"),
        F.coalesce(F.col("_best.verdict"), F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the host rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")
