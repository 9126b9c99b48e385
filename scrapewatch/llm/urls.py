"""URL verdicts from rules and host reputations.

A page that a rule fits has its verdict from there. For the rest, the share of unwanted
pages is estimated for each host from pages whose outcome is known. The estimate has a
beta-binomial prior from the host's registered domain, whose own prior comes from its
suffix and that of the suffix from all pages. How much a prior counts for follows from how
much hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule): a host and a path prefix; the longest that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words that mark a url as gambling, adult, pharmacy, advertising or spam.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "payday", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
)
#: Labels before a country's code that belong to its suffix, as in co.uk.
COUNTRY_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Least and most pages that a prior may count for, and the standard errors below a share for its lower bound.
PRIOR_PAGES = (1.0, 1000.0)
BOUND_ERRORS = 1.0
#: A page is blocked when the lower bound of its host's blocked share lies above this.
BLOCK_ABOVE = 0.5


def url_host(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise("")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)).otherwise("")


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """verdict and rule of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def has_unwanted_word(host: Column, path: Column) -> Column:
    """1 where a whole word of host or path is on the list, else 0."""
    return F.concat(host, path).rlike(f"(?i)(?<![a-z])({'|'.join(UNWANTED_WORDS)})(?![a-z])").cast("int")


def url_suffix(host: Column) -> Column:
    """The last label of a host, or the last two where a country has suffixes of its own."""
    return F.regexp_extract(host, rf"((?:(?<![^.])(?:{'|'.join(COUNTRY_SECOND_LEVELS)})\.(?=[a-z]{{2}}$))?[^.]*)$", 1)


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of unwanted pages for each host, with its lower bound.

    ``pages`` has host and blocked: 1, 0, or null where the outcome is unknown; such pages
    don't count. Levels are aggregated one from the other, so a host with very many pages is
    one row from the first exchange on.
    """
    hosts = pages.groupBy("host").agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("known"))
    suffix = url_suffix(F.col("host"))
    # The registered domain is the suffix with one more label.
    inner = F.substring_index(F.expr("left(host, length(host) - length(suffix) - 1)"), ".", -1)
    hosts = hosts.withColumn("suffix", suffix).withColumn("domain", F.concat_ws(".", inner, "suffix"))

    bad, known = F.sum("bad"), F.sum("known")
    parts = F.count_if(F.col("known") > 0)
    spread = F.sum(F.when(F.col("known") > 0, F.col("bad") * F.col("bad") / F.col("known")))
    every = hosts.agg(bad.alias("bad"), known.alias("known"), parts.alias("hosts"), F.sum(F.col("known") * F.col("known")).alias("squares"), spread.alias("spread"))
    # Moment estimate of the correlation of outcomes within a host, without which hosts differ by chance only.
    chance = F.expr("bad / known * (1 - bad / known)")
    correlation = F.try_divide(F.expr("spread - bad * bad / known") - chance * F.expr("hosts - 1"), chance * F.expr("known - squares / known - (hosts - 1)"))
    least, most = map(F.lit, PRIOR_PAGES)
    strength = F.when(correlation > 0, F.greatest(least, F.least(most, 1 / correlation - 1))).otherwise(most)
    every = every.where("known > 0").select(F.struct(((F.col("bad") + 0.5) / (F.col("known") + 1.0)).alias("mean"), strength.alias("pages")).alias("prior"))
    no_pages = F.struct(F.lit(0.5).alias("mean"), least.alias("pages"))

    suffixes = hosts.groupBy("suffix").agg(bad.alias("bad"), known.alias("known")).withColumn("prior", F.coalesce(every.scalar(), no_pages))
    mean = (F.col("bad") + F.col("prior.pages") * F.col("prior.mean")) / (F.col("known") + F.col("prior.pages"))
    suffixes = suffixes.select("suffix", F.struct(mean.alias("mean"), "prior.pages").alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(bad.alias("bad"), known.alias("known")).join(suffixes, "suffix")
    domains = domains.select("domain", F.struct(mean.alias("mean"), "prior.pages").alias("prior"))

    judged = hosts.join(domains, "domain").select("host", mean.alias("share"), (F.col("known") + F.col("prior.pages")).alias("weight"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return judged.select("host", F.col("share").alias("blocked_share"), (F.col("share") - BOUND_ERRORS * error).alias("blocked_share_low"))


def judge_pages(pages: DataFrame, rules=RULES, block_above: float = BLOCK_ABOVE, outcome: Column | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's share of unwanted pages for every page.

    ``outcome`` may use page_id, host, path and url and is 1 for a page known as unwanted, 0 for
    one known as good and null if unknown; by default words in the url tell. Pages that a rule
    decides say nothing about a host's others and count as unknown. Null urls and those without
    ``://`` have an empty host and path; they share one reputation. Repeated rows stay, an empty
    table gives no rows.
    """
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    parts = parts.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    parts = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    outcome = has_unwanted_word(F.col("host"), F.col("path")) if outcome is None else outcome
    known = parts.select("host", F.when(F.col("match").isNull(), outcome).alias("blocked"))
    judged = parts.join(host_reputation(known), "host", "left")
    method = F.when(F.col("blocked_share_low") > block_above, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", method).alias("verdict"), "blocked_share")
