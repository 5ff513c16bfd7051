"""Judging URLs by host and path rules, and by a weighted vocabulary found with an Aho-Corasick automaton."""

import re
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ascii_lower, read_table
from .url_terms import JOINING, LURES, SOFT_TERMS, STRICT_TERMS

#: One strict term is enough to reject a URL. Soft ones also occur in the URLs of harmless pages, so only several different ones reject.
LEAST_SOFT = 2


class Rule(NamedTuple):
    """Holds for a host and its subdomains where the path begins with the given one."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def _automaton(strict: tuple, soft: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, terms in (("joining", JOINING), ("lure", LURES), ("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term, (term, kind))
    found.make_automaton()
    return found


def _hits(address: str, automaton: ahocorasick.Automaton) -> tuple[set, set]:
    """The different strict and soft terms in address, with the lures that stand right beside a soft term.

    A term counts where it stands alone, between characters other than
    letters and digits, or where such a word consists of known terms only.
    Lures behind a soft term count anywhere; in the host's name, those before
    it and joining words do as well.
    """
    words, begun = {}, {}  # words: by first and last place, their terms; begun: by place, first place and terms of a word filled up to there
    for end, hit in automaton.iter(address):
        start = end - len(hit[0]) + 1
        first, before = begun.get(start, (None, None)) if address[start - 1:start].isalnum() else (start, frozenset())
        if before is None:
            continue
        into, key = (begun, end + 1) if address[end + 1:end + 2].isalnum() else (words, (first, end))
        if into is begun:
            begun[key] = (first, begun.get(key, (first, frozenset()))[1] | before | {hit})
        else:
            words[key] = words.get(key, frozenset()) | before | {hit}
    host = re.match(r"(?:.*?://)?[^/?#]*", address).end()
    kinds = {kind: {term for found in words.values() for term, of in found if of == kind} for kind in ("strict", "soft")}
    lures, before = set(), None
    for (first, end), found in sorted(words.items()):
        soft, in_host = any(kind == "soft" for _, kind in found), end < host
        own = {term for term, kind in found if kind == "lure" or in_host and kind == "joining"}
        beside = before is not None and first - before[0] == 2
        if soft or beside and before[1]:
            lures |= own
        if soft and beside and in_host:
            lures |= before[2]
        before = end, soft, own
    return kinds["strict"], kinds["soft"] | lures


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty without '://'. The path ends before '?' or '#'."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple = RULES, strict: tuple = STRICT_TERMS, soft: tuple = SOFT_TERMS, least_soft: int = LEAST_SOFT) -> DataFrame:
    """(page, host, path, rule, verdict, strict_hits, soft_hits) for each row of pages: page is the row itself.

    The longest rule that fits decides. Without one, a URL is blocked for
    one strict term or for least_soft different soft terms, and allowed
    otherwise. Terms are searched in the whole URL, also behind '?' and '#'
    and without '://', with %-escapes decoded. A url without '://' has an
    empty host and path, so no rule fits it. A NULL url is allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"), "url")
    rule = verdict = None
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = (F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))
        fits &= F.startswith("path", F.lit(r.path))
        rule = F.when(fits, r.host + r.path) if rule is None else rule.when(fits, r.host + r.path)
        verdict = F.when(fits, r.verdict) if verdict is None else verdict.when(fits, r.verdict)

    def search(urls: pd.Series) -> pd.DataFrame:
        automaton = _automaton(strict, soft)
        hits = [_hits(unquote(url or "").lower(), automaton) for url in urls]
        return pd.DataFrame({"strict_hits": [sorted(a) for a, _ in hits], "soft_hits": [sorted(b) for _, b in hits]})

    terms = F.pandas_udf(search, "strict_hits array<string>, soft_hits array<string>")
    found = split.withColumn("terms", terms("url")).select("page", "host", "path", "terms.*")
    bad = (F.size("strict_hits") > 0) | (F.size("soft_hits") >= least_soft)
    own = F.when(bad, "block").otherwise("allow")
    none = F.lit(None).cast("string")
    return found.select("page", "host", "path", (none if rule is None else rule).alias("rule"),
                        F.coalesce(none if verdict is None else verdict, own).alias("verdict"), "strict_hits", "soft_hits")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits it and whether it is allowed."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
