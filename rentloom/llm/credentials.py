"""Finding secrets in texts, including credentials that are only recognisable as a whole.

Some strings are secrets by their form. Others, such as a user name, a short password, a random-looking word or a
database address, are everyday text on their own and a leak together. Such weak candidates are reported only where
an interval join finds a complementary part nearby in the same scope: a paragraph or a configuration section.
Everything here is a built-in expression; only the positions of matches are shuffled, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rentloom.llm.corpus import text_or_empty
from rentloom.session import scratch_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of part. Group 1 of ``pattern`` is its value, and a match with a shorter one than ``shortest`` is
    dropped. Only texts that match the cheaper pattern ``hint`` can hold one."""

    name: str
    role: str
    pattern: str
    hint: str
    weak: bool = False
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_HINT = "[:=]"
_LONG_TOKEN_HINT = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20}"
_SERVICE_SCHEMES = "postgres|postgresql|mysql|mongodb|mongodb\\+srv|redis|rediss|amqp|amqps|ftp|sftp|ssh|smtp|ldap|s3"
_MIXED_CASE_AND_DIGITS = (
    "(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
)

BASE_SECRET_RULES = (
    SecretRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_HINT,
        shortest=6,
    ),
    SecretRule("access", "identifier", "(AKIA[A-Z0-9]{16,})", _LONG_TOKEN_HINT),
    SecretRule("hex", "secret", "([0-9a-f]{24,})", _LONG_TOKEN_HINT),
)
SECRET_RULES = (
    *BASE_SECRET_RULES,
    SecretRule(
        "url_login",
        "secret",
        r"(?<=://)[^\s:/@]{1,128}:([^\s/@]{1,256})(?=@\w)",
        _ASSIGNMENT_HINT,
    ),
    SecretRule(
        "account",
        "identifier",
        rf"(?i:user(?:_?name)?|login|uid|(?:client|key|account)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        _ASSIGNMENT_HINT,
        weak=True,
    ),
    SecretRule(
        "passphrase",
        "secret",
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT_PATTERN}([^\s"',;]{{3,}})""",
        _ASSIGNMENT_HINT,
        weak=True,
    ),
    SecretRule(
        "opaque",
        "secret",
        f"(?<![A-Za-z0-9+/]){_MIXED_CASE_AND_DIGITS}([A-Za-z0-9+/]{{20,}}={{0,2}})",
        _LONG_TOKEN_HINT,
        weak=True,
    ),
    SecretRule(
        "endpoint",
        "endpoint",
        rf"(?<![A-Za-z])(?:(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}|(?=(?:{_SERVICE_SCHEMES})://|https?://api\.))"
        r"((?:[a-z0-9+]{2,16}://)?[\w.-]{3,}+(?::[0-9]{2,5})?+)(?![:@])",
        _ASSIGNMENT_HINT,
        weak=True,
    ),
)
_SCOPE_END_RULE = SecretRule(
    "scope_end", "scope_end", r"(\n[ \t\r]*+\n|\n\[[^\]\n]{1,64}\])", "\n", weak=True
)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and the ``secrets`` in each row's whole ``text``, ordered by start and then as in ``KINDS``.

    A secret has its ``kind``, the ``start`` and ``end`` of the whole match in code points, the end exclusive, and
    ``value_start``, from which on it should be redacted. Matches of one kind are leftmost and don't overlap. A weak
    secret needs an identifier or endpoint within ``reach`` characters in its scope, and those need a secret; a weak
    candidate that lies within a certain one isn't reported again.

    Null and empty texts hold none. Each row gives one row, also if it is repeated or its id null. Other columns are
    ignored, and no rows give no rows.
    """
    hints = {
        hint: f"hint_{number}"
        for number, hint in enumerate(
            kind.hint for kind in (*SECRET_RULES, _SCOPE_END_RULE)
        )
    }
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    hinted = texts.withColumns(
        {name: col("text").rlike(hint) for hint, name in hints.items()}
    )
    matches = array(
        *(
            when(col(hints[kind.hint]), _match_lengths(kind))
            for kind in (*SECRET_RULES, _SCOPE_END_RULE)
        )
    )
    scanned = scratch_table(
        hinted.select(
            monotonically_increasing_id().alias("row"), "doc_id", matches.alias("all")
        )
    )

    parts = scratch_table(_explode_matches(scanned))
    reported = parts.where(~col("weak")).unionByName(
        _confirm_weak_matches(parts, reach)
    )
    in_order = sort_array(
        collect_list(struct("start", "number", "kind", "end", "value_start"))
    )
    secrets = transform(in_order, lambda secret: secret.dropFields("number"))
    found = reported.groupBy("row").agg(secrets.alias("secrets"))
    return scanned.join(found, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _match_lengths(kind: SecretRule) -> Column:
    """For each match, the lengths of the ``gap`` before it, of the ``match`` and of its ``value``; null for none."""
    pieces = {
        "gap": split("text", kind.pattern),
        "match": regexp_extract_all("text", lit(kind.pattern), 0),
        "value": regexp_extract_all("text", lit(kind.pattern), 1),
    }
    lengths = arrays_zip(
        *(transform(texts, length).alias(name) for name, texts in pieces.items())
    )
    return when(col("text").rlike(kind.pattern), lengths)


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """One row per match with its position, a running sum of the lengths, and the number of its scope."""
    kinds = (*SECRET_RULES, _SCOPE_END_RULE)

    def of_kind(field: str) -> Column:
        return lit([getattr(kind, field) for kind in kinds])[col("number")]

    has_parts = exists(F.slice("all", 1, len(SECRET_RULES)), isnotnull)
    by_kind = (
        scanned.where(has_parts)
        .repartition("row")
        .select("row", posexplode("all").alias("number", "matches"))
    )
    matches = by_kind.select(
        "row", "number", posexplode("matches").alias("ordinal", "length")
    )
    so_far = Window.partitionBy("row", "number").orderBy("ordinal")
    end = F.sum(col("length.gap") + col("length.match")).over(so_far)
    placed = matches.withColumn("end", end).where(
        col("length.value") >= of_kind("shortest")
    )
    described = placed.select(
        "row",
        "number",
        of_kind("name").alias("kind"),
        (of_kind("role") == "secret").alias("is_secret"),
        of_kind("weak").alias("weak"),
        (col("end") - col("length.match")).alias("start"),
        (col("end") - col("length.value")).alias("value_start"),
        "end",
    )
    ends_scope = col("kind") == _SCOPE_END_RULE.name
    scope = count_if(ends_scope).over(Window.partitionBy("row").orderBy("start"))
    return described.withColumn("scope", scope).where(~ends_scope)


def _confirm_weak_matches(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complementary one within reach and lie within no certain one.

    The join is on bins of ``reach`` characters, so a part meets only its neighbours however long the text is.
    """

    def binned(rows: DataFrame, margin: int) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / reach), floor((col("end") + margin) / reach)
        )
        return rows.withColumn("bin", explode(bins))

    place = ["row", "scope", "bin"]
    others = binned(parts, 0).select(
        *place, struct("start", "end", "weak", "is_secret").alias("other")
    )
    other = col("other")
    distance = greatest(other["start"] - col("end"), col("start") - other["end"])
    completes = (other["is_secret"] != col("is_secret")) & distance.between(0, reach)
    contains = (
        ~other["weak"]
        & (other["start"] <= col("value_start"))
        & (col("end") <= other["end"])
    )
    neighbours = (
        binned(parts.where("weak"), reach)
        .join(others, place)
        .where(completes | contains)
    )
    return (
        neighbours.groupBy(*parts.columns)
        .agg(bool_or(contains).alias("known"))
        .where("NOT known")
        .drop("known")
    )
