"""URL filtering with pattern rules looked up by their rarest literal token.

A rule list may hold hundreds of thousands of patterns; running each of them
on every URL is out of the question.  Every text that a pattern matches
contains the pattern's literal tokens, so a rule is filed under the one token
that the fewest URLs contain.  A URL then fetches, by its own tokens, the few
rules that could match, and only those run their regular expression.

Rules are a table of (pattern, action), with `allow` or `block` as the action.
Pattern syntax: `||` at the start anchors at the host or one of its parent
domains, `^` stands for one character that is no ASCII letter or digit, or for
an end of the address, `*` for any text; everything else is literal.  Patterns
are matched against host and path.  A site rule, `||host/path`, outranks every
other pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
NOT_TOKEN = "[^a-z0-9]+"

#: Words in host names or paths that mark gambling, adult, pharmacy, tracking and spam sites.
UNWANTED = (
    "^ads^", "^adult^", "^bet^", "^bets^", "^betting^", "^casino^", "^casinos^", "^escort^",
    "^gambling^", "^pills^", "^poker^", "^porn^", "^sex^", "^slots^", "^spam^", "^track^",
    "^tracker^", "^viagra^", "^warez^", "^xxx^",
)


def parse_rules(rules: DataFrame) -> DataFrame:
    """(rule, action, is_site, regex, tokens) for the distinct rules of a table;
    rows without a pattern or an action are left out.

    `regex` is the pattern as a regular expression over host and path.  `tokens` are
    its literal tokens found whole in every address that it matches: a run of letters
    and digits counts only if the pattern fixes what stands on both sides of it.  A
    rule without any has the token ''."""
    site = F.col("pattern").startswith("||")
    rule = F.regexp_replace("pattern", r"^\|\|", "")
    literal = F.regexp_replace(rule, r"([^\p{L}\p{N}_/*^-])", r"\\$1")
    text = F.replace(F.replace(literal, F.lit("*"), F.lit("(?s:.*)")), F.lit("^"), F.lit("(?:^|$|[^A-Za-z0-9])"))
    regex = F.when(site, F.concat(F.lit(r"^(?:[^/]*\.)?"), text)).otherwise(F.concat(F.lit("(?i)"), text))
    lower = F.translate(F.replace("pattern", F.lit("||"), F.lit("^")), UPPER, LOWER)
    tokens = F.regexp_extract_all(lower, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    return rules.select("pattern", "action").dropna().distinct().select(
        rule.alias("rule"), "action", site.alias("is_site"), regex.alias("regex"),
        F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit(""))).alias("tokens"),
    )


def host_of(url: Column) -> Column:
    """Lower-case host after the first `://`; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; '' without `://`."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _tokens(address: Column) -> Column:
    """Distinct tokens of an address, always with '' for rules without a token."""
    words = F.split(F.translate(address, UPPER, LOWER), NOT_TOKEN)
    return F.array_distinct(F.concat(F.array(F.lit("")), words))


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules of `parse_rules` with the `token` each is filed under: the one of
    its tokens that the fewest `addresses` contain."""
    filed = rules.withColumn("token", F.explode("tokens"))
    seen = (
        addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
        .groupBy("token").agg(F.count("*").alias("urls"))
    )
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    return filed.join(seen, "token", "left").groupBy("rule", "action", "is_site", "regex").agg(rarest)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every row's URL: (id, host, path, rule, pattern, verdict).

    `rule` is the longest site rule that fits, else null, and decides; without one,
    `pattern` is the longest other pattern that matches and decides; without any, the
    URL is allowed.  Of equally long patterns the first by text decides, and `allow`
    before `block`.  Null URLs and URLs without `://` have an empty host and path and
    match no site rule.  Repeated rows are judged one by one; other columns of `pages`
    are not read.  With no rules, everything is allowed."""
    parsed = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    ).withColumn("address", F.concat("host", "path"))
    index = rule_index(parsed, parse_rules(rules))
    hit = F.when(
        F.col("regex").isNotNull() & F.expr("address rlike regex"),
        F.struct((~F.col("is_site")).alias("other"), (-F.length("rule")).alias("size"), "rule", "action"),
    )
    best = (
        parsed.withColumn("row", F.monotonically_increasing_id())
        .withColumn("token", F.explode(_tokens(F.col("address"))))
        .join(index, "token", "left")
        .groupBy("row", "id", "host", "path")
        .agg(F.min(hit).alias("best"))
    )
    return best.select(
        F.col("id").alias(id_col), "host", "path",
        F.when(~F.col("best.other"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.action", F.lit("allow")).alias("verdict"),
        F.when(F.col("best.other"), F.col("best.rule")).alias("pattern"),
    )
