"""URL filtering by pattern rules that are looked up by their rarest token."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = "[^a-zA-Z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on a host, or its subdomains, whose path starts with a path.

    ``*`` stands for any characters within one label or path segment; a host of
    just ``*`` is any host."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        def escaped(text: str, any_character: str) -> str:
            return any_character.join(re.sub(r"([^A-Za-z0-9/])", r"\\\1", part) for part in text.split("*"))

        host = "[^/]*" if self.host == "*" else rf"(?:[^/]*\.)?{escaped(self.host, '[^./]*')}"
        return f"^{host}{escaped(self.path, '[^/]*')}"

    @property
    def tokens(self) -> list[str]:
        """The words that every matching URL holds between separators.  The
        path's last word may go on in the URL, so it isn't one."""
        whole = re.findall("[a-zA-Z0-9*]+", self.host) + re.findall("[a-zA-Z0-9*]+(?=[^a-zA-Z0-9*])", self.path)
        return sorted({token for token in whole if "*" not in token})


def _ascii_lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge_urls(pages: DataFrame, rules: list[Rule], fallback: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, n_checked) for every page.

    The longest fitting rule decides.  Where none fits, the longest fitting rule
    of ``fallback`` gives the verdict, else it is allow; ``rule`` is then null.
    Of rules of one length the first in text order wins.

    Each rule is filed under that token of its own which the fewest URLs hold,
    counted over all pages.  A URL's tokens fetch the rules to check, and only
    those run their regular expression; ``n_checked`` counts them.  The rules
    travel with the query plan, so the lists should hold thousands, not millions.

    The host is what stands between the first ``://`` and the next slash, question
    mark or hash, with ASCII letters lowered; the path goes on from there to a
    question mark or hash.  Null URLs and those without ``://`` have neither and
    match no rule.  Repeated rows are judged alike, each for itself."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select("page_id", _ascii_lower(F.regexp_extract(url, parts, 1)).alias("host"),
                          F.regexp_extract(url, parts, 2).alias("path"))
    parsed = parsed.withColumn("site", F.concat("host", "path"))
    tokens = F.array_distinct(F.split("site", SEPARATORS))

    everything = [(rule, 0) for rule in rules] + [(rule, 1) for rule in fallback]
    wanted = sorted({token for rule, _ in everything for token in rule.tokens})
    held = F.array_intersect(tokens, F.array(*[F.lit(t) for t in wanted]).cast("array<string>"))
    # One row for each token of the rules at most.
    uses = {row.token: row["count"] for row in parsed.select(F.explode(held).alias("token")).groupBy("token").count().collect()}
    filed: dict[str, list[tuple[Rule, int]]] = {}
    for rule, rank in everything:
        token = min(rule.tokens, key=lambda t: (uses.get(t, 0), t), default="")
        filed.setdefault(token, []).append((rule, rank))

    def listed(entries: list[tuple[Rule, int]]) -> Column:
        return F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(-len(rule.text)).alias("length"), F.lit(rule.text).alias("rule"),
                                  F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern")) for rule, rank in entries])

    index = F.create_map(*[c for token, entries in filed.items() for c in (F.lit(token), listed(entries))])
    # Rules without a whole token are filed under the empty one, which every URL has.
    fetched = F.filter(F.transform(F.array_union(tokens, F.array(F.lit(""))), lambda token: index[token]), lambda r: r.isNotNull())
    checked = parsed.withColumn("fetched", F.flatten(fetched) if filed else F.array())
    if not filed:
        return checked.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"),
                              F.lit(0).alias("n_checked"))
    best = F.array_min(F.filter("fetched", lambda r: F.rlike("site", r["pattern"])))
    return checked.withColumn("best", best).select(
        "page_id", "host", "path", F.when(F.col("best.rank") == 0, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.size("fetched").alias("n_checked"))
