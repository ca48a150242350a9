"""Filter page captures by dated block lists.

List entries are dated changes: a domain is added to a list or removed from it.  They
become validity intervals, and an as-of join judges each capture by the entries that
were active when the page was fetched, not by today's lists.  An entry also covers all
subdomains.  Each distinct host is matched with the intervals once, so the captures
themselves are joined on their host only and never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from catlogit.llm.tables import free_name


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dots; NULL if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``domain, list_name, valid_from, valid_until`` from dated changes.

    ``changes`` has ``domain, list_name, changed_at, action`` (``add`` or ``remove``).  An
    interval runs from an addition up to, not including, the next removal; without one it
    is open (NULL).  Of changes at the same moment an addition wins.  Repeated additions
    extend nothing, removals without an addition and rows with a missing value are ignored.
    """
    domain = F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "")
    rows = changes.select(domain.alias("domain"), "list_name", "changed_at", (F.lower("action") == "add").alias("listed"))
    rows = rows.dropna().where("domain != ''").groupBy("domain", "list_name", "changed_at").agg(F.max("listed").alias("listed"))
    by_time = Window.partitionBy("domain", "list_name").orderBy("changed_at")
    turns = rows.withColumn("before", F.lag("listed", 1, False).over(by_time)).where("listed != before")
    turns = turns.withColumn("valid_until", F.lead("changed_at").over(by_time))
    return turns.where("listed").select("domain", "list_name", F.col("changed_at").alias("valid_from"), "valid_until")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the ``list:domain`` entries active at fetch time.

    Captures without a host or fetch time are not blocked.  Repeated rows are judged each.
    The new columns' names are lengthened by ``_`` where ``captures`` has them already.
    """
    host, key, spans = (free_name(captures, n) for n in ("host", "listed_host", "entries"))
    rows = captures.withColumn(host, url_host(F.col(url_col)))
    hosts = rows.select(F.col(host).alias("host")).where("host IS NOT NULL").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entry = F.struct("valid_from", "valid_until", F.concat_ws(":", "list_name", "domain").alias("name"))
    listed = (hosts.withColumn("domain", F.explode(parents)).join(validity_intervals(changes), "domain")
              .groupBy(F.col("host").alias(key)).agg(F.array_sort(F.collect_list(entry)).alias(spans)))
    time = F.col(time_col)
    active = F.filter(spans, lambda e: (e.valid_from <= time) & (e.valid_until.isNull() | (time < e.valid_until)))
    names = F.coalesce(F.array_sort(F.transform(active, lambda e: e["name"])), F.array().cast("array<string>"))
    blocked_by = free_name(captures, "blocked_by")
    out = rows.join(listed, F.col(host) == F.col(key), "left").withColumn(blocked_by, names)
    return out.withColumn(free_name(captures, "blocked"), F.size(blocked_by) > 0).drop(host, key, spans)
