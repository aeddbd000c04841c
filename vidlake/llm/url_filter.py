"""Judge URLs by pattern rules, running only the rules that can match.

A rule has the literal tokens that every URL it matches must hold.  It is
indexed under the one of them that fewest URLs hold; each URL fetches the rules
under its own tokens, and only those run their regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(whole: Column) -> Column:
    """Distinct parts of ``host + path`` between dots and slashes."""
    return F.array_distinct(F.filter(F.split(whole, r"[./]"), lambda t: t != ""))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Each distinct url with its host, path, rule and verdict.

    ``rules`` has (rule, verdict), a rule being a host and the beginning of a
    path, as in ``example.org/en/``.  It fits the host itself and its subdomains;
    the longest fitting rule decides, then the first by name and verdict.  URLs
    that no rule fits have a null rule and the verdict ``default``.  Null URLs
    and those without ``://`` have an empty host and path.  Null rules fit nothing.
    """
    urls = pages.select(F.col(url).alias("url")).distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    whole = F.concat("host", "path")
    url_tokens = urls.where("host <> ''").select("url", whole.alias("whole"), F.explode(tokens(whole)).alias("token"))
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))

    # The last part of a rule's path may end within a token of the URL, so it is no literal token.
    literal = F.explode(tokens(F.regexp_extract("rule", r"(?s)^(.*)/", 1))).alias("token")
    by_token = rules.where("rule IS NOT NULL").distinct().select("rule", "verdict", literal).join(frequencies, "token", "left")
    rarest = by_token.groupBy("rule", "verdict").agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    quoted = F.concat(F.lit(r"(?s)^([^/]*\.)?\Q"), F.replace(F.col("rule"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    index = rarest.withColumn("pattern", quoted)

    fitting = url_tokens.join(index, "token").where(F.regexp_like("whole", F.col("pattern")))
    first = F.min(F.struct((-F.length("rule")).alias("n"), "rule", "verdict")).alias("best")
    judged = fitting.groupBy("url").agg(first)
    return urls.join(judged, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
