"""Detect session tokens leaked into free-text fields.

This is the only job that reads tokens. It hashes them with SHA-256 during the scan, so no
plaintext token appears in shuffle files, query plans, logs or the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    unhex,
)

from tallyhouse.operators.frames import with_literal_columns, materialize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import is_live
from tallyhouse.sources.reader import read_source, read_sources
from tallyhouse.sources.schemas import FEEDBACK, ISSUES, SESSIONS

# Valid token characters. A candidate is a maximal sequence of these, with outer dots trimmed.
TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9_.-]"

# Lengths at or above this share one bucket, which bounds the set of collected token lengths.
LONG_TOKEN_BYTES = 256


def find_leaks(texts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions whose `jwt` appears in each `text`, with the other columns of `texts`.

    Candidate tokens are extracted from the text and joined by digest. Keeping only candidates with
    a known token length discards nearly all prose without missing a leak. The rest are materialized
    before the join, so Spark knows how small they are and can avoid shuffling the sessions.
    """
    record_cols = [name for name in texts.columns if name != "text"]
    tokens = sessions.filter(col("jwt") != "")
    (lengths,) = tokens.agg(collect_set(_length_bucket("jwt"))).first()
    candidate_pattern = (
        f"{TOKEN_CHARACTER_PATTERN}{{{min(lengths, default=LONG_TOKEN_BYTES)},}}"
    )
    matches = regexp_extract_all("text", lit(candidate_pattern), 0)
    candidate_digests = (
        texts.select(*record_cols, explode(matches).alias("run"))
        .withColumn("candidate", btrim("run", lit(".")))
        .filter(_length_bucket("candidate").isin(lengths))
        .select(*record_cols, _digest("candidate"))
        .distinct()
    )
    session_digests = tokens.select(
        col("_id").alias("session_id"), is_live().alias("session_live"), _digest("jwt")
    )
    leaks = lookup_join(session_digests, materialize(candidate_digests), ["digest"])
    return leaks.select(*record_cols, "session_id", "session_live")


def token_leak_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report live feedback and issues containing a token, and whether its session is still live."""
    feedback, issues = read_sources(spark, source_dir, FEEDBACK, ISSUES)
    comments = feedback.filter(is_live()).select("_row", "comment")
    issue_texts = issues.filter(is_live()).select(
        "id", concat_ws(" ", "summary", "description")
    )
    texts = with_literal_columns(
        comments.toDF("record_id", "text"), source=FEEDBACK.name
    ).unionByName(
        with_literal_columns(issue_texts.toDF("record_id", "text"), source=ISSUES.name)
    )
    return find_leaks(
        texts, read_source(spark, source_dir, SESSIONS, with_secrets=True)
    )


def _length_bucket(column: str) -> Column:
    return least(octet_length(column), lit(LONG_TOKEN_BYTES))


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256)).alias("digest")
