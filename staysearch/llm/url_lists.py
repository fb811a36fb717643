"""Block and allow lists that change over time, applied as they stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def host_of(url: Column) -> Column:
    """Host of a web address in lower case, without user, port and last dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def list_periods(changes: DataFrame) -> DataFrame:
    """Turn dated changes of list entries into the periods in which each entry holds.

    ``changes`` has ``entry`` (a host), ``changed_at`` and ``verdict``
    (``block``, ``allow``, or null when the entry is taken off).  Returns a row
    per entry: entry, periods (verdict, valid_from, valid_to), in order of
    time; a period ends as the next begins, the last one never.  Of changes at
    the same moment ``block`` wins over ``allow``, and both over null.  Changes
    without an entry or time are left out, other columns ignored.
    """
    entry = F.rtrim(F.lower(F.trim("entry")), F.lit("."))
    strongest = (
        changes.where("entry is not null and changed_at is not null")
        .groupBy(entry.alias("entry"), "changed_at")
        .agg(F.max(F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1)).alias("rank"))
    )
    dated = F.array_sort(F.collect_list(F.struct(
        "changed_at", F.when(F.col("rank") == 2, "block").when(F.col("rank") == 1, "allow").alias("verdict"))))
    periods = F.transform("dated", lambda x, i: F.struct(
        x["verdict"].alias("verdict"), x["changed_at"].alias("valid_from"),
        F.get("dated", i + 1)["changed_at"].alias("valid_to")))
    return strongest.groupBy("entry").agg(dated.alias("dated")).select("entry", periods.alias("periods"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide for every capture by the entries that held when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are
    ignored.  An entry covers its host and every host below it, and the most
    specific entry in force decides.  Returns one row per capture: page_id,
    fetched_at, host, verdict (``allow`` where no entry holds), entry and
    valid_from of the entry that decided, or null.  A capture without a host
    or time meets no entry.
    """
    periods = list_periods(changes)
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "fetched_at",
                           host_of(F.col("url")).alias("host"))
    names = F.split("host", r"\.")
    # a.b.c is covered by entries for a.b.c, b.c and c; "level" is the number of names.
    parents = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.struct(
        n.alias("level"), F.array_join(F.slice(names, -n, n), ".").alias("entry")))
    held = F.filter("periods", lambda p: (p["valid_from"] <= F.col("fetched_at"))
                    & (p["valid_to"].isNull() | (F.col("fetched_at") < p["valid_to"])))
    ruling = F.when(F.col("period.verdict").isNotNull(), F.struct("parent.level", "parent.entry", "period"))
    return (
        rows.select("*", F.explode_outer(F.when(F.col("fetched_at").isNotNull(), parents)).alias("parent"))
        .join(periods, F.col("parent.entry") == periods["entry"], "left")
        .select("row", "page_id", "fetched_at", "host", "parent", F.get(held, F.lit(0)).alias("period"))
        .groupBy("row", "page_id", "fetched_at", "host").agg(F.max(ruling).alias("ruling"))
        .select("page_id", "fetched_at", "host", F.coalesce("ruling.period.verdict", F.lit("allow")).alias("verdict"),
                "ruling.entry", "ruling.period.valid_from")
    )
