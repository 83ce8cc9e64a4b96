"""Rule-based URL allowlisting and blocklisting in pure Spark SQL.

Each rule is a regex over host and path, indexed by the rarest token that every matching URL must
contain. URLs are joined to candidate rules on their tokens, and only those rules are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    prepare_join_side,
    join_lookup,
    alias_columns,
    text_or_empty,
)

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# Added to every URL's tokens, so rules without a literal token are indexed under it.
WILDCARD_TOKEN = ""
HOST_OR_SUBDOMAIN_PATTERN = r"\A(?:[^/]*\.)?"
TOKEN_BOUNDARY_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``action``, ``host`` and ``path``.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path.
    """
    host = _lower_ascii(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    host_end = F.when(path == "", r"(?:/|\z)").otherwise("")
    regex = F.concat(F.lit(HOST_OR_SUBDOMAIN_PATTERN), _escape_regex(rule), host_end)
    delimited = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(sites, SITE, rule, regex, delimited)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``action`` and ``pattern`` into case-insensitive rules that match anywhere.

    ``*`` matches any text, and ``^`` matches a separator or either end of the string. A leading
    ``||`` anchors the pattern to the start of the host or of one of its labels.
    """
    pattern = F.col("pattern")
    is_anchored = pattern.startswith("||")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\|", ""))
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", TOKEN_BOUNDARY_PATTERN)):
        body = F.replace(body, F.lit(wildcard), F.lit(replacement))
    regex = F.concat(
        F.lit("(?is)"),
        F.when(is_anchored, HOST_OR_SUBDOMAIN_PATTERN).otherwise(""),
        body,
    )
    return _compile_rules(patterns, PATTERN, pattern, regex, pattern)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and ``rule_kind``, and the ``verdict``.

    ``rules`` is any union of compiled rules. Site rules take precedence over patterns, then longer
    rules over shorter ones, then block over allow. URLs that match no rule are allowed. A null URL
    has an empty host and path. Duplicate rows get the same result, rules with a null field are
    ignored, and either table may be empty. The id is only used as a salt, to spread rows with the
    same address across tasks, and may be null.
    """
    host, path = split_url(text_or_empty(url_col))
    join_keys = {"row_id": F.col(id_col), "address": F.concat(host, path)}
    words = F.regexp_extract_all(_lower_ascii(F.col("address")), F.lit("[a-z0-9]+"), 0)
    token = F.explode(F.array_append(F.array_distinct(words), WILDCARD_TOKEN)).alias(
        "token"
    )
    url_tokens = pages.select(*alias_columns(join_keys)).select("*", token)
    text_bytes = 2 * (F.octet_length("regex") + F.octet_length("rule"))
    rule_index = prepare_join_side(
        index_rules(rules, url_tokens.groupBy("token").count()), text_bytes
    )
    matches = url_tokens.join(rule_index, "token").filter(
        F.regexp_instr("address", "regex") > 0
    )
    priority = F.struct(
        F.col("rule_kind") == SITE, F.length("rule"), "action", "rule", "rule_kind"
    )
    verdicts = matches.groupBy(*join_keys).agg(F.max(priority).alias("best"))
    verdicts = verdicts.selectExpr(
        *join_keys, "best.rule", "best.rule_kind", "best.action AS verdict"
    )
    verdicts = prepare_join_side(
        verdicts, 2 * (F.octet_length("address") + F.octet_length("rule"))
    )
    joined = join_lookup(
        pages.withColumns({"host": host, "path": path}), verdicts, join_keys
    )
    return joined.fillna({"verdict": ALLOW})


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Assign each rule its rarest ``token``, based on the URL ``count`` in ``token_counts``.

    Ties go to the longer token.
    """
    rule_cols = [name for name in rules.columns if name != "tokens"]
    candidates = rules.select(*rule_cols, F.explode_outer("tokens").alias("token"))
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    rarest_token = F.coalesce(F.min(sort_key)["token"], F.lit(WILDCARD_TOKEN)).alias(
        "token"
    )
    return (
        candidates.join(token_counts, "token", "left")
        .groupBy(*rule_cols)
        .agg(rarest_token)
    )


def _compile_rules(
    df: DataFrame, kind: str, rule: Column, regex: Column, text: Column
) -> DataFrame:
    """Select valid rules along with their regex and candidate index tokens.

    Only a token with a separator on both sides is guaranteed to be a whole token of the URL.
    """
    whole_token_pattern = F.lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    return df.filter(F.col("action").isin(ALLOW, BLOCK) & rule.isNotNull()).select(
        rule.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "action",
        regex.alias("regex"),
        F.regexp_extract_all(_lower_ascii(text), whole_token_pattern, 0).alias(
            "tokens"
        ),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
