"""Pseudonymize PII and secrets with realistic, format-preserving surrogates.

Each entity in the corpus maps to one surrogate, derived from a secret key and the entity's
normalised value (its ``identity``):

- Given names map to another name of the same gender and script. Surnames preserve their script,
  vowel and consonant pattern, and any gendered suffix.
- Numbers preserve their separators, and IP addresses the width of each part. Cards preserve their
  network digit and IBANs their country code, and both get valid check digits.
- Email addresses and secrets preserve each character's class, case and script. Letters in
  unsupported scripts fall back to Latin.

A candidate that collides with a real entity or another entity's surrogate is regenerated, so the
mapping is one-to-one and consistent across documents.
All logic runs in Spark SQL. Query plans expose the key, so treat them as equally sensitive.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    reverse,
    row_number,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from trendlake.llm import entities
from trendlake.llm.texts import drop_null_ids
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.scratch import materialize

# After this many collisions, assume the format's value space is exhausted and widen it.
_FORMAT_PRESERVING_ATTEMPTS = 4
_MAX_ATTEMPTS = 64

# Pairs of (lowercase character class, replacement alphabet).
_ALPHABETS = (
    (r"\d", "0123456789"),
    (r"[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    (r"[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    (r"[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδθκλμνπρστφ"),
    (r"[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկմնպսվտր"),
    (r"\p{IsGeorgian}", "აბგდევილმნორსტ"),
    (r"[\p{IsHebrew}&&\p{L}]", "אבגדהוזלסרשת"),
    (r"[\p{IsArabic}&&\p{L}]", "بتجدرسعفكلمن"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगजतदनपबमरलवस"),
    (r"[\p{IsThai}&&\p{L}]", "กคงจชดตนบปมรลส"),
    (r"\p{IsHiragana}", "あかさたなはまやらわ"),
    (r"\p{IsKatakana}|ー", "アカサタナハマヤラワ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴"),
    (r"\p{IsHangul}", "강김민박서수영윤이준지현"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
# The (prefix, suffix) patterns that a surrogate preserves, by entity kind.
_PRESERVED_AFFIXES = {
    "email": ("", r"\.[\p{L}\p{M}]+"),
    "card": (r"\d", r"\d"),
    "iban": (r"[a-z]{2}", ""),
    "ipv6_address": (r"fe80|\w\w", ""),
    "phone": (r"\d\d(?=\d{9})|\d", ""),
    "secret": (rf"(?:{entities.KEY_PREFIXES})(?=.{{16}})", ""),
    "surname": (
        r"(?:Ma?c|O')(?=\p{Lu})",
        r"[оеё]ва?|ина?|ск(?:ий|ая)|[ηοα]ς|ου|ova|sk[ai]",
    ),
}


def replace_entities(
    docs: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Replace entity mentions in ``text`` with surrogates, preserving all other columns.

    Texts without mentions, including null and empty ones, pass through without a shuffle.
    Duplicate rows get identical replacements. ``count_as`` names a column to add or overwrite
    with the mention count.
    """
    doc_structs = drop_null_ids(docs).select(struct("*").alias("doc"))
    has_mentions = entities.has_mentions(col("doc.text"))
    affected_docs = materialize(doc_structs.where(has_mentions), "affected")
    mentions = find_mentions(affected_docs.select("doc.doc_id", "doc.text"))
    replacements = mentions.join(
        build_surrogate_table(mentions, key), ["kind", "identity"]
    )
    edits = (
        replacements.withColumn("written", _match_mention_format())
        .groupBy("doc_id", "text_hash")
        .agg(
            *aliased_exprs(
                written="sort_array(collect_set(struct(place, written))).written",
                surnames="max(surnames)",
            )
        )
    )
    keyed_docs = affected_docs.selectExpr(
        "doc", "doc.doc_id", "xxhash64(doc.text) AS text_hash"
    )
    segments = entities.split_on_mentions(col("doc.text"), col("surnames"))
    text = array_join(
        zip_with(segments, "written", lambda a, b: concat_ws("", a, b)), ""
    )
    rewritten_docs = keyed_docs.join(edits, ["doc_id", "text_hash"]).select(
        col("doc").withField("text", text).alias("doc"), size("written").alias("count")
    )
    result = rewritten_docs.union(
        doc_structs.where(~has_mentions).withColumn("count", lit(0))
    )
    if count_as:
        result = result.withColumn("doc", col("doc").withField(count_as, col("count")))
    return result.select("doc.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Materialize one row per ``mention`` with its index (``place``), ``kind`` and ``identity``.

    A surname detected after a title or given name is also matched everywhere else in that text.
    These ``surnames`` are stored on the text's first mention only. ``text_hash`` distinguishes
    different texts with the same ``doc_id``.
    """
    # Wrap the expensive extraction in a generator so it is not re-evaluated for each reference.
    extracted_df = drop_null_ids(docs).select(
        "doc_id",
        "text",
        explode(array(entities.extract_mentions(col("text")))).alias("cued"),
    )
    matched_df = extracted_df.where("size(cued) > 0").withColumns(
        {
            "text_hash": xxhash64("text"),
            "surnames": entities.filter_surnames(col("cued")),
        }
    )
    second_pass_mentions = entities.extract_mentions(col("text"), col("surnames"))
    all_mentions = when(size("surnames") > 0, second_pass_mentions).otherwise(
        col("cued")
    )
    mentions = matched_df.select(
        "doc_id",
        "text_hash",
        "surnames",
        posexplode(all_mentions).alias("place", "mention"),
    )
    kind = entities.classify_mention(col("mention"))
    mentions = mentions.withColumns(
        {"surnames": expr("if(place = 0, surnames, NULL)"), "kind": kind}
    )
    identity = entities.normalise_mention(col("mention"), col("kind"))
    return materialize(mentions.withColumn("identity", identity), "mentions")


def build_surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """Map each (``kind``, ``identity``) pair to a ``surrogate`` that is unique within its kind.

    Surrogates never equal a real identity in the corpus, except for given names, which are
    permuted. When candidates collide, the smallest identity is assigned the value.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    pending = mentions.select("kind", "identity").distinct()
    real_identities = pending.where("kind <> 'given_name'").selectExpr(
        "kind", "identity AS surrogate"
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("identity")
    )
    assigned_dfs = []
    for attempt in range(_MAX_ATTEMPTS):
        reserved_dfs = [real_identities, *(df.drop("identity") for df in assigned_dfs)]
        combined_df = union_all(
            [_generate_candidates(pending, key, attempt), *reserved_dfs]
        )
        flagged_df = combined_df.withColumn(
            "is_free", row_number().over(collision_window) == 1
        )
        flagged_df = materialize(flagged_df.where("identity IS NOT NULL"), "surrogates")
        assigned_dfs.append(flagged_df.where("is_free").drop("is_free"))
        pending = flagged_df.where("NOT is_free").select("kind", "identity")
        if pending.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(f"No unused surrogate is left for a {pending.first().kind}.")


def _generate_candidates(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` for each entity for the given attempt."""
    kind = col("kind")
    identity = col("identity")
    seed = col("seed")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    inner_hash = sha2(
        concat_ws(":", key_digest, lit(str(attempt)), kind, identity), 256
    )
    prefix_patterns = {
        name: f"^(?:{prefix})" for name, (prefix, _) in _PRESERVED_AFFIXES.items()
    }
    suffix_patterns = {
        name: f"(?<=...)(?:{suffix})$"
        for name, (_, suffix) in _PRESERVED_AFFIXES.items()
    }
    affixes_df = pending.withColumns(
        {
            "seed": sha2(concat(key_digest, inner_hash), 256),
            "head": _part(prefix_patterns),
            "tail": _part(suffix_patterns),
        }
    )
    pad_count = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    body = expr(
        "substr(identity, len(head) + 1, len(identity) - len(head) - len(tail))"
    )
    is_number = kind.isin(*entities.SEPARATED_KINDS, *entities.HEX_KINDS)
    padding = when(is_number, "0" * pad_count).otherwise("an" * pad_count)
    is_hex_secret = (kind == "secret") & identity.rlike(r"^(?=.*\d)\p{XDigit}+$")
    is_hex = is_hex_secret | kind.isin(*entities.HEX_KINDS)
    randomized_df = affixes_df.withColumn("is_hex", is_hex).withColumn(
        "stem",
        concat("head", _randomize_chars(concat(body, padding), seed, col("is_hex"))),
    )
    surrogate = (
        when(kind == "given_name", _surrogate_given_name(identity, key))
        .when(
            kind == "ip_address",
            _surrogate_ip_address(identity, seed, same_widths=not pad_count),
        )
        .when(kind == "card", _append_luhn_digit(col("stem")))
        .when(kind == "iban", _with_iban_check_digits(col("stem")))
        .otherwise(concat("stem", "tail"))
    )
    return randomized_df.select("kind", "identity", surrogate.alias("surrogate"))


def _part(patterns: dict[str, str]) -> Column:
    """Extract the part of ``identity`` matching the pattern for its kind, or an empty string."""
    matches = [
        when(col("kind") == kind, regexp_extract("identity", pattern, 0))
        for kind, pattern in patterns.items()
    ]
    return coalesce(*matches, lit(""))


def _randomize_chars(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class and case."""

    def randomize_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        alphabet = when(is_hex & lower.between("a", "f"), "abcdef")
        for char_class, replacement_chars in _ALPHABETS:
            alphabet = alphabet.when(lower.rlike(char_class), replacement_chars)
        alphabet_index = pmod(xxhash64(seed, index), length(alphabet)).cast("int")
        replacement = substr(alphabet, alphabet_index + 1, lit(1))
        return coalesce(
            when(char == lower, replacement).otherwise(upper(replacement)), char
        )

    return array_join(transform(split(text, ""), randomize_char), "")


def _surrogate_given_name(name: Column, key: str) -> Column:
    """Map a given name through a keyed cyclic permutation of names of its script and gender."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += map(":".join, zip(permuted, permuted[1:] + permuted[:1]))
    return try_element_at(str_to_map(lit(",".join(pairs))), name)


def _surrogate_ip_address(address: Column, seed: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        width = length(octet)
        min_value = element_at(lit([0, 10, 100]), width) if same_widths else lit(0)
        range_size = element_at(lit([10, 90, 156]), width) if same_widths else lit(256)
        return (min_value + pmod(xxhash64(seed, index), range_size)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two mod-97 check digits that follow the country code."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_mention_format() -> Column:
    """Format the surrogate with the separators and letter case of the original mention."""
    mention = col("mention")
    surrogate = col("surrogate")
    identity_length = length("identity")
    kind, one = col("kind"), lit(1)

    def replace_alnum(char: Column, index: Column) -> Column:
        n_remaining = regexp_count(substr(mention, index + 1), lit(r"\p{Alnum}"))
        replacement = substr(surrogate, identity_length - n_remaining + 1, one)
        return when(
            char.rlike(r"\p{Alnum}") & (n_remaining <= identity_length), replacement
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        mention_char = substr(mention, least(index + 1, length(mention)), one)
        return when(mention_char == F.lower(mention_char), char).otherwise(upper(char))

    number = array_join(transform(split(mention, ""), replace_alnum), "")
    number = concat(number, substr(surrogate, identity_length + 1))
    formatted = when(kind.isin(*entities.SEPARATED_KINDS), number).otherwise(surrogate)
    has_uppercase = kind.isin(*entities.CASE_INSENSITIVE_KINDS) & (
        mention != F.lower(mention)
    )
    case_matched = array_join(transform(split(formatted, ""), match_case), "")
    return when(has_uppercase, case_matched).otherwise(formatted)
