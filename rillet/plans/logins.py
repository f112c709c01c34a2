"""Jobs over login results (``login_attempts``): counts, failure bursts and column protection."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.crypto import decrypt_text, encrypt_text
from rillet.functions.text import split_literal
from rillet.functions.timefmt import parse_local_time_ms
from rillet.operators.aggregates import keyed_count as count_per_key
from rillet.operators.patterns import adjacent_pairs
from rillet.sources.tables import read_table


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_attempts")


def keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts per user and result, both exactly as written."""
    return count_per_key(logins(spark, tables_dir), ["user_id", "state"])


def failure_pairs(rows: DataFrame, within: float = 3.0, failure: str = "failure",
                  key: str = "user_id") -> DataFrame:
    """Adjacent failures of one key less than ``within`` seconds apart (overlapping matches)."""
    pairs = adjacent_pairs(rows, [key], "epoch_s", "seq", "state", failure, within)
    return pairs.select(key, "first_seq", "second_seq", F.col("first_t").alias("first_s"),
                        F.col("second_t").alias("second_s"))


def consecutive_events(spark: SparkSession, tables_dir: str, within: float = 3.0) -> DataFrame:
    """Pairs of neighbouring login failures by the same user less than ``within`` seconds apart."""
    return failure_pairs(logins(spark, tables_dir), within)


def protect_ip(rows: DataFrame, key_b64: str, mode: str = "ECB") -> DataFrame:
    """``seq, ip_enc, ip_dec``: the address encrypted with the caller's key, and decrypted back."""
    enc = encrypt_text("ip", key_b64, mode)
    out = rows.select("seq", enc.alias("ip_enc"))
    return out.withColumn("ip_dec", decrypt_text("ip_enc", key_b64, mode))


def parse_time_text(rows: DataFrame, text: str, zone: str) -> DataFrame:
    """Add ``epoch_ms`` parsed from ``yyyy-M-d HH:mm:ss`` wall-clock text in ``zone``."""
    return rows.withColumn("epoch_ms", parse_local_time_ms(text, zone))


def parse_delimited(lines: DataFrame, line: str = "line", sep: str = ",",
                    strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ``user_id,ip,state,epoch_s`` lines by position: ``(accepted, rejected)``.

    No quoting and no trimming; fields after the fourth are ignored.  A line
    with fewer than four fields, or whose fourth field is not a decimal integer,
    is rejected; in ``strict`` mode such a line fails the job instead.
    """
    fields = lines.withColumn("_f", F.split(F.col(line), re.escape(sep), -1))
    fourth = F.element_at("_f", 4)
    ok = (F.size("_f") >= 4) & fourth.rlike(r"^[+-]?[0-9]+\z") & fourth.try_cast("bigint").isNotNull()
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("line does not fit the layout: "), F.col(line))))
    marked = fields.withColumn("_ok", ok)
    accepted = marked.filter("_ok").select(
        *[c for c in lines.columns if c != line],
        F.element_at("_f", 1).alias("user_id"), F.element_at("_f", 2).alias("ip"),
        F.element_at("_f", 3).alias("state"), fourth.cast("bigint").alias("epoch_s"))
    rejected = marked.filter(~F.col("_ok")).drop("_f", "_ok")
    return accepted, rejected


def pipe_tokens(rows: DataFrame) -> DataFrame:
    """``token`` rows from ``line`` split on ``|`` (JVM split rules)."""
    return rows.select(F.explode(split_literal("line", "|")).alias("token"))
