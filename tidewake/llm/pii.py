"""Format-preserving PII pseudonymization in pure Spark SQL.

Each value that passes its format's validation is encoded as a mixed-radix digit vector, permuted by a keyed Feistel
network, and rendered in the original format with recomputed check digits. The mapping is deterministic across
documents, collision-free, and reversible by anyone who has the key.
"""

import hashlib
import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

FEISTEL_ROUNDS = 10

# Characters are substituted within their own alphabet. Characters outside these alphabets are left unchanged.
_LOWER_CASE = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWER_CASE,
    *(letters.upper() for letters in _LOWER_CASE),
)

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "DATE'1900-01-01'"
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format, defined by a regex and SQL expressions over the matched ``value``.

    ``digits`` and ``radices`` define the vector to permute. ``written`` renders the pseudonym from the ``permuted``
    vector.
    """

    kind: str
    pattern: str
    is_valid: str
    digits: str
    radices: str
    written: str


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _interleave_sql(segments: str, replacements: str) -> str:
    """Build SQL that interleaves two string arrays into a single string, starting with the first segment."""
    return f"array_join(zip_with({segments}, {replacements}, (gap, filling) -> concat_ws('', gap, filling)), '')"


def _character_format(
    kind: str,
    pattern: str,
    is_valid: str,
    parts_pattern: str,
    finalize_sql: str = "draft",
    alphabets: tuple[str, ...] = _ALPHABETS,
) -> PiiFormat:
    """Build a format whose characters are permuted within their alphabets.

    ``parts_pattern`` has three capture groups: a preserved prefix, the body to permute, and a preserved suffix.
    ``finalize_sql`` post-processes the reassembled string, which is bound to ``draft``.
    """
    prefix, body, suffix = (
        f"regexp_extract(value, {_sql_literal(parts_pattern)}, {group})"
        for group in (1, 2, 3)
    )
    char_class = _sql_literal(f"[{''.join(alphabets)}]")
    characters = f"regexp_extract_all({body}, {char_class}, 0)"
    alphabet = f"filter(array({', '.join(map(_sql_literal, alphabets))}), letters -> contains(letters, c))[0]"
    replacements = f"zip_with({characters}, permuted, (c, digit) -> substr({alphabet}, digit + 1, 1))"
    return PiiFormat(
        kind,
        pattern,
        is_valid,
        digits=f"transform({characters}, c -> instr({alphabet}, c) - 1)",
        radices=f"transform({characters}, c -> length({alphabet}))",
        written=_sql_let(
            "draft",
            f"concat({prefix}, {_interleave_sql(f'split({body}, {char_class}, -1)', replacements)}, {suffix})",
            finalize_sql,
        ),
    )


def _luhn_sum(text: str) -> str:
    """Build SQL for the Luhn sum mod 10: every second digit from the right is doubled and reduced to its digit sum."""
    digits = f"reverse(regexp_extract_all({text}, '[0-9]', 0))"
    terms = f"transform({digits}, (d, n) -> if(n % 2 = 0, int(d), int(d) * 2 - if(d > '4', 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _iban_remainder(text: str) -> str:
    """Build SQL for the IBAN mod-97 checksum: the first four characters move to the end and letters map to 10-35."""
    characters = (
        f"regexp_extract_all(concat(substr({text}, 5), left({text}, 4)), '[0-9A-Z]', 0)"
    )
    step = "if(c <= '9', rest * 10 + ascii(c) - ascii('0'), rest * 100 + ascii(c) - ascii('A') + 10) % 97"
    return f"aggregate({characters}, 0, (rest, c) -> {step})"


def _date_format(pattern: str, date_fmt: str) -> PiiFormat:
    year, month, day = (
        f"int(substr(value, {date_fmt.index(field) + 1}, {len(field)}))"
        for field in ("yyyy", "MM", "dd")
    )
    days = f"datediff(to_date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)), {_FIRST_DAY})"
    low_radix = _DAY_RADICES[1]
    pseudonym = f"date_format(date_add({_FIRST_DAY}, permuted[0] * {low_radix} + permuted[1]), '{date_fmt}')"
    digits = f"array(int({days} / {low_radix}), {days} % {low_radix})"
    return PiiFormat(
        "date",
        pattern,
        f"{days} IS NOT NULL",
        digits,
        f"array{_DAY_RADICES}",
        pseudonym,
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""
    octets = "split(value, '[.]')"
    octet_min = "array(0, 10, 100)[length(part) - 1]"
    return PiiFormat(
        "ip_address",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        f"forall({octets}, part -> int(part) >= {octet_min} AND int(part) <= 255)",
        digits=f"transform({octets}, part -> int(part) - {octet_min})",
        radices=f"transform({octets}, part -> array(10, 90, 156)[length(part) - 1])",
        written=f"array_join(zip_with({octets}, permuted, (part, digit) -> string({octet_min} + digit)), '.')",
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format. All fields must be nonzero, and the area number must be below 900 and not 666."""
    area = "int(left(value, 3))"
    group = "int(substr(value, 5, 2))"
    serial = "int(right(value, 4))"
    output_fields = (
        "permuted[0] + if(permuted[0] < 665, 1, 2), permuted[1] + 1, permuted[2] + 1"
    )
    return PiiFormat(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        f"{area} NOT IN (0, 666) AND {area} < 900 AND {group} > 0 AND {serial} > 0",
        digits=f"array({area} - if({area} < 666, 1, 2), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        written=f"format_string('%03d-%02d-%04d', {output_fields})",
    )


_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)

# Order matters: when several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    _character_format(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}+",
        "true",
        r"^()(.*)(\.\p{L}+)$",
    ),
    _character_format(
        "card",
        r"(?<![0-9]\.)(?:[0-9]{13,19}+(?!\.[0-9])|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
        f"{_luhn_sum('value')} = 0",
        r"^(.)(.*)(.)$",
        _sql_let(
            "stem",
            "left(draft, length(draft) - 1)",
            f"concat(stem, (10 - {_luhn_sum('concat(stem, 0)')}) % 10)",
        ),
    ),
    _character_format(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+| [A-Z0-9]{4}(?: [0-9]{4}){1,6}+(?: [0-9]{1,3}+)?)",
        f"{_iban_remainder('value')} = 1",
        r"^(.{4})(.*)()$",
        _sql_let(
            "stem",
            "overlay(draft, '00', 3)",
            f"overlay(stem, lpad(98 - {_iban_remainder('stem')}, 2, '0'), 3)",
        ),
    ),
    _character_format(
        "phone",
        rf"(?:\+1[ .-]?)?{_NORTH_AMERICAN_PHONE_PATTERN}"
        r"|\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}",
        "regexp_count(value, '[0-9]') >= 8 AND regexp_count(value, '[0-9]') <= 15",
        # Zones 1 and 7 use single-digit country codes; elsewhere, the first two digits identify the country or region.
        r"^(\+[17]|\+[0-9]{1,2}|)(.*)()$",
    ),
    _ssn_format(),
    _ip_address_format(),
    _date_format(r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2}", "dd.MM.yyyy"),
    _date_format(r"[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}", "MM/dd/yyyy"),
    _character_format("access_key", r"AKIA[0-9A-Z]{16}", "true", r"^(AKIA)(.*)()$"),
    _character_format(
        "hex_token",
        rf"(?:{_SECRET_LABEL_PATTERN})?[0-9a-fA-F]{{32,256}}+",
        "value RLIKE '[0-9]'",
        rf"^({_SECRET_LABEL_PATTERN}|)(.*)()$",
        alphabets=(string.digits, "abcdef", "ABCDEF"),
    ),
    _character_format(
        "secret",
        rf"{_SECRET_LABEL_PATTERN}[A-Za-z0-9_+/-]{{8,256}}+",
        "value RLIKE '[0-9]'",
        rf"^({_SECRET_LABEL_PATTERN})(.*)()$",
    ),
)

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``pii`` column listing the kind of each replaced value in text order.

    Text length is preserved, as are values that fail validation, separators, country codes, top-level domains and the
    first digit of a card number. A pseudonym depends only on the key and the value, regardless of separators, case or
    date format. Rows are processed independently without a shuffle, so ids and duplicates have no effect. Null text
    stays null and has no findings.

    The query plan contains a digest of the key, so treat plans and event logs as secret.
    """
    findings_sql, rewrite_sql = _build_rewrite_sql(key, kinds, direction=1)
    with_findings = docs.withColumn("pii", expr(findings_sql))
    return with_findings.withColumns(
        {"text": expr(rewrite_sql), "pii": array_compact("pii.kind")}
    )


def pseudonymize_text(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize ``text`` like :func:`pseudonymize`, without adding the ``pii`` column."""
    return docs.withColumn(
        "text", expr(_sql_let("pii", *_build_rewrite_sql(key, kinds, direction=1)))
    )


def reidentify(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace the pseudonyms in ``text`` with their original values."""
    return docs.withColumn(
        "text", expr(_sql_let("pii", *_build_rewrite_sql(key, kinds, direction=-1)))
    )


def _build_rewrite_sql(
    key: str, kinds: Collection[str], direction: int
) -> tuple[str, str]:
    """Build two SQL expressions: one finds PII in ``text``, the other rewrites it given those findings as ``pii``."""
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"need a key, and some of the kinds {', '.join(PII_KINDS)}")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    pattern = _sql_literal(
        rf"(?<![\p{{L}}0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?![\p{{L}}0-9])"
    )
    # Prefilter: every format contains a digit, "@" or a fixed prefix, which is much cheaper to find than a full match.
    may_contain_pii = "text RLIKE '[0-9@]' OR contains(text, 'AKIA')"
    matches = f"if({may_contain_pii}, regexp_extract_all(text, {pattern}, 0), array())"
    rewrite_sql = f"if(size(pii) = 0, text, {_interleave_sql(f'split(text, {pattern}, -1)', 'pii.pseudonym')})"
    return (
        f"transform({matches}, value -> {_build_finding_sql(formats, key, direction)})",
        rewrite_sql,
    )


def _build_finding_sql(formats: list[PiiFormat], key: str, direction: int) -> str:
    """Build SQL for the ``kind`` and ``pseudonym`` of a matched ``value`` (null and the original value if invalid)."""

    def build_format_case(field: str) -> str:
        branches = (
            f"WHEN {i} THEN {getattr(fmt, field)}" for i, fmt in enumerate(formats)
        )
        return f"CASE form {' '.join(branches)} END"

    match_branches = (
        f"WHEN value RLIKE {_sql_literal(f'^(?:{fmt.pattern})$')} THEN if({fmt.is_valid}, {i}, NULL)"
        for i, fmt in enumerate(formats)
    )
    kind = f"get(array({', '.join(_sql_literal(fmt.kind) for fmt in formats)}), form)"
    tweak = f"concat_ws(':', '{hashlib.sha256(key.encode()).hexdigest()}', {kind}, string(radices))"
    permuted = _sql_let(
        "radices",
        build_format_case("radices"),
        _sql_let(
            "tweak", tweak, _build_feistel_sql(build_format_case("digits"), direction)
        ),
    )
    pseudonym = f"if(form IS NULL, value, {_sql_let('permuted', permuted, build_format_case('written'))})"
    return _sql_let(
        "form",
        f"CASE {' '.join(match_branches)} END",
        f"struct({kind} AS kind, {pseudonym} AS pseudonym)",
    )


def _build_feistel_sql(digits: str, direction: int) -> str:
    """Build SQL that applies a Feistel network to ``digits``, using the bound ``radices`` and ``tweak``.

    Even and odd positions form the two halves. Each round hashes one half with the tweak and adds the result to the
    other, so subtracting in reverse round order inverts the permutation.
    """
    rounds = (
        f"sequence(0, {FEISTEL_ROUNDS - 1})"
        if direction > 0
        else f"sequence({FEISTEL_ROUNDS - 1}, 0)"
    )
    seed = "sha2(concat_ws(':', tweak, turn, string(filter(state, (digit, n) -> n % 2 != turn % 2))), 256)"
    shifted_digit = f"pmod(digit + {direction} * int(pmod(xxhash64(n, seed), radices[n])), radices[n])"
    step = _sql_let(
        "seed",
        seed,
        f"transform(state, (digit, n) -> if(n % 2 = turn % 2, {shifted_digit}, digit))",
    )
    return f"aggregate({rounds}, CAST({digits} AS ARRAY<INT>), (state, turn) -> {step})"
