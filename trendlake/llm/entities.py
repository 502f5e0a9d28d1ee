"""Detect PII and secrets in text with Spark SQL regular expressions.

A *mention* is a matched span of text. Its *identity* is its normalised value, with formatting
removed, so ``+1 (202) 555-0143`` and ``202.555.0143`` are mentions of the same entity.

A name is a listed given name, or one of the two capitalised words after such a name or a title.
Initials and particles between them are not matched, nor are surnames in caseless scripts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

# Common given names by script and gender, excluding names that are also common words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Catherine Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Priya Sarah
        Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David
        Diego Edward François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen
        Kevin Klaus Luis Matthew Michael Miguel Paul Peter Pierre Rahul Richard Robert Stefan Steven
        Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("armenian", "female"): "Անահիտ Գայանե Լուսինե Մարիամ Նարինե".split(),
    ("armenian", "male"): "Արամ Արմեն Գագիկ Հայկ Տիգրան".split(),
    ("hebrew", "female"): "אביגיל אסתר לאה רבקה רחל".split(),
    ("hebrew", "male"): "אברהם יוסף יעקב יצחק משה".split(),
    ("arabic", "female"): "خديجة زينب عائشة فاطمة مريم".split(),
    ("arabic", "male"): "إبراهيم إسماعيل محمد مصطفى يوسف".split(),
    ("devanagari", "female"): "अंजलि अनीता नेहा प्रियंका सुनीता".split(),
    ("devanagari", "male"): "रमेश राजेश राहुल संजय सुरेश".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics and particles that can precede a surname.
_TITLES = r"Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Prof\.|Herr|Frau|Mme|Mlle|Sr\.|Sra\."
_SURNAME_PARTICLES = "da|de|de la|del|di|du|van|van den|van der|von|von der"
# Words that start a new sentence after an initial, as in "Elizabeth I. She", and are not surnames.
_SENTENCE_STARTERS = (
    "After|And|At|But|He|Her|His|In|It|On|She|That|The|Then|They|This|We|When"
)
# Labels that precede a secret value, and the API key formats of well-known services by prefix.
_SECRET_LABELS = (
    "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key"
)
_KEY_FORMATS = {
    "AKIA|ASIA": r"[A-Z0-9]{16}",
    "AIza": r"[\w-]{35}",
    "gh[opsu]_|sk-|[rs]k_(?:live|test)_": r"[A-Za-z0-9]{20,}+",
    "github_pat_|xox[abprs]-": r"[\w-]{20,}+",
    "eyJ": r"[\w-]{8,999}+(?:\.[\w-]{8,}+){2}",
}
KEY_PREFIXES = "|".join(_KEY_FORMATS)
# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

_NAME = r"(?:Ma?c|O')?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = "|".join(ALL_GIVEN_NAMES)

# Entity types identified by format alone. Where formats overlap, the first takes precedence.
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,63}+"
    r"@(?:[\p{L}\p{M}\p{N}-]{1,63}\.){1,8}\p{L}[\p{L}\p{M}]{1,23}"
)
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{length // 4 - 1}}}(?: ?[A-Z\d]){{{length % 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_HEX_PATTERNS = {
    "ipv6_address": (
        rf"(?:[23]{_HEX}{{3}}|(?i:fe80|f[cd]{_HEX}{{2}}))"
        rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
    ),
    "mac_address": (
        rf"(?<!\b{_HEX}{{2}}[:-])(?![\d-]{{17}}){_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?![:-]{_HEX})"
    ),
}
_NUMERIC_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{16}|[3-6]\d{3}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ -]?\d){7,14}"
    ),
}

_SECRET_PATTERNS = (
    *(f"(?:{prefixes}){suffix}" for prefixes, suffix in _KEY_FORMATS.items()),
    rf"""(?<=[=:"'] ?)(?<=(?i:{_SECRET_LABELS})["']? ?[=:] ?["']?)"""
    r"""(?!(?<=: )\p{L}++(?![\w/+!@#$%^&*-]))[A-Za-z0-9][\w/+!@#$%^&*-]{5,}+""",
    r"(?<=Bearer )(?=[\w~+/-]*\d)[\w~+/-]{16,}+(?:\.[\w~+/-]++)*+",
    r"(?<=PRIVATE KEY-----\r?\n)[\w+/=]{16,}+(?:\r?\n[\w+/=]++)*+",
)
# Separator between two parts of a name: a space, optional initials and an optional particle.
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. )?(?:\p{{Lu}}\. )?(?:(?:{_SURNAME_PARTICLES}) )?"
# ``\G`` anchors to the end of the previous match, so most words skip the expensive lookbehind.
_SURNAME = (
    rf"(?:(?<=\G{_NAME_SEPARATOR})"
    rf"(?<=(?:{_GIVEN_NAME}|{_TITLES})(?:{_NAME_SEPARATOR}\p{{Lu}}[\p{{L}}'-]{{1,30}})?{_NAME_SEPARATOR})"
    rf"|(?<={_WORD_START}(?:{_TITLES}){_NAME_SEPARATOR}))"
    rf"(?!(?<=\p{{Lu}}\. )(?:{_SENTENCE_STARTERS}){_WORD_END}|(?:{_TITLES}) ){_NAME}"
)
_MENTION_PATTERNS = (
    _EMAIL,
    rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    rf"(?={_HEX}{{2,4}}+[:-])(?:{'|'.join(_HEX_PATTERNS.values())})",
    rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_PATTERNS.values())})",
    *_SECRET_PATTERNS,
    rf"(?=[\p{{Lu}}\p{{Lo}}])(?:(?<!\p{{L}}\p{{M}}{{1,3}})(?:{_GIVEN_NAME})(?!\p{{M}})|{_SURNAME})",
)
_ANY_MENTION = f"{_WORD_START}(?:{'|'.join(_MENTION_PATTERNS)}){_WORD_END}"

HEX_KINDS = tuple(_HEX_PATTERNS)
# Entity types whose separators or case, respectively, are ignored during normalisation.
SEPARATED_KINDS = ("card", "iban", "mac_address", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("email", "iban", *HEX_KINDS)


def has_mentions(text: Column) -> Column:
    return coalesce(text.rlike(_ANY_MENTION), lit(False))


def extract_mentions(text: Column, surnames: Column | None = None) -> Column:
    """Extract mentions in order of appearance, including standalone matches of ``surnames``."""
    return regexp_extract_all(text, _build_mention_pattern(surnames), 0)


def split_on_mentions(text: Column, surnames: Column) -> Column:
    """Return the text before, between and after the matches of :func:`extract_mentions`."""
    return split(text, _build_mention_pattern(surnames))


def filter_surnames(mentions: Column) -> Column:
    return array_distinct(
        F.filter(mentions, lambda mention: classify_mention(mention) == "surname")
    )


def classify_mention(mention: Column) -> Column:
    kind = when(mention.isin(ALL_GIVEN_NAMES), "given_name")
    patterns = {
        "email": _EMAIL,
        "iban": _IBAN,
        **_HEX_PATTERNS,
        **_NUMERIC_PATTERNS,
        "surname": _NAME,
    }
    for name, pattern in patterns.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("secret")


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Lowercase addresses, strip separators from numbers and drop a phone's country code 1."""
    alphanumeric = lower(regexp_replace(mention, r"\P{Alnum}", ""))
    return (
        when(kind == "phone", regexp_replace(alphanumeric, r"^1(?=\d{10}$)", ""))
        .when(kind.isin(*SEPARATED_KINDS), alphanumeric)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def _build_mention_pattern(surnames: Column | None) -> Column:
    if surnames is None:
        return lit(_ANY_MENTION)
    surname_pattern = concat(
        lit(f"|{_WORD_START}(?:"), array_join(surnames, "|"), lit(")")
    )
    combined_pattern = concat(lit(_ANY_MENTION), surname_pattern, lit(_WORD_END))
    return when(size(surnames) > 0, combined_pattern).otherwise(_ANY_MENTION)
