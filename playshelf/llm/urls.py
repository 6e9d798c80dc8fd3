"""Match URLs against arbitrarily large allowlists and blocklists of hosts and path prefixes.

Each URL takes two lookups in sorted digest arrays. The first uses its host suffixes to find listed
hosts and their rules' path lengths. The second uses path prefixes of those lengths to find rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.digest_array import lookup_array_values
from playshelf.llm.tasks import sanitize_utf8

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, else ""."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each `url` against `rules` (host, path, verdict); add host, path, rule and verdict.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path; a null or
    empty path matches any path. The longest rule wins, with ties going to the longer host, then to
    "block". Rules without a host or verdict are ignored, and an unknown verdict raises ValueError.
    If no rule matches (e.g. a null URL or one without `://`), rule is null and verdict is
    `default`. Rows are evaluated independently. Other columns are preserved unless an output
    column has the same name.
    """
    rules = rules.select(
        _ascii_lower(sanitize_utf8("host")).alias("host"),
        F.coalesce(sanitize_utf8("path"), F.lit("")).alias("path"),
        "verdict",
    ).where("host != '' AND verdict IS NOT NULL")
    label_count = F.size(F.split("host", "[.]"))
    is_unknown = ~F.col("verdict").isin(*VERDICTS)
    max_labels, has_unknown_verdict = rules.agg(
        F.max(label_count), F.max(is_unknown)
    ).first()
    if has_unknown_verdict or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")

    path_lengths = F.collect_set(F.length("path")).alias("lengths")
    host_lookup = rules.groupBy("host").agg(F.to_json(F.struct("host", path_lengths)))
    rule_lookup = (
        rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat_ws("#", "host", "path"),
            F.to_json(F.struct("host", "path", "verdict")),
        )
    )
    host_suffixes_sql = f"""array_distinct(
        transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n)))"""
    path_prefixes_sql = """flatten(transform(
        transform(rule, entry -> from_json(entry, 'host string, lengths array<int>')),
        listed -> transform(listed.lengths, n -> concat(listed.host, '#', left(path, n)))))"""
    longest_match_sql = """array_max(transform(
        transform(rule, entry -> from_json(entry, 'host string, path string, verdict string')),
        r -> struct(length(r.host || r.path), length(r.host), r.host || r.path AS text, r.verdict)
    ))"""

    url = sanitize_utf8("url")
    df = pages.drop("host", "path", "rule", "verdict")
    df = df.withColumns({"host": url_host(url), "path": url_path(url)})
    df = lookup_array_values(
        df.withColumn("rule", F.expr(host_suffixes_sql)), "rule", host_lookup
    )
    df = lookup_array_values(
        df.withColumn("rule", F.expr(path_prefixes_sql)), "rule", rule_lookup
    )
    return df.withColumn("rule", F.expr(longest_match_sql)).withColumns(
        {
            "rule": F.col("rule.text"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
