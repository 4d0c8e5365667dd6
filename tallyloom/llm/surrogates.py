"""Pseudonymise personal data with keyed, format-preserving surrogates.

Mentions that differ only in formatting, such as a card number with and without spaces, are normalised to one entity.
Each entity gets one unique surrogate across the corpus, and no surrogate collides with a real entity in the corpus.

Executors run only built-in Spark functions. The key never appears in a query plan, so Spark does not log it.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns, with_pushdown_barrier, named
from tallyloom.llm.documents import let
from tallyloom.llm.personal_data import (
    NAME_KINDS,
    SCRIPTS,
    SECRET,
    STREET_TYPES,
    SURNAME,
    classify_mention,
    mention_pattern,
    extract_name_words,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize

ATTEMPTS_PER_LENGTH = 8

# A keyed pseudorandom generator: maps a salt and a bound to an integer in [0, bound).
Sampler = Callable[[Column | int, Column | int], Column]

_GROUPED_KINDS = ("iban", "card", "national_id", "phone")
_CASE_SENSITIVE_KINDS = ("access_key", SECRET)
_CAPITALISED_KINDS = (*NAME_KINDS, "street_address")
_GROUP_MEMBER = "[0-9A-Z+]"
_FEMININE_ENDING = "(?iu)(?<=ов|ев|ин)а$"
_LISTED_NAME_ATTEMPTS = 1


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Return ``docs`` with every mention in ``text`` replaced by its surrogate. ``key`` must be kept secret.

    Null texts, empty texts and texts without mentions are unchanged. Null and duplicate ids do not affect the result,
    all other columns pass through regardless of name, and empty input gives empty output.
    """
    replaced = _replace(docs, key)
    output_cols = (
        F.col("text") if name == "text" else F.col("row").getField(name).alias(name)
        for name in docs.columns
    )
    return replaced.select(*output_cols)


def pseudonymise_with_report(docs: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, and the count (``n_replaced``) and ``kinds`` of replacements."""
    replaced = _replace(docs.select("doc_id", "text"), key)
    kinds = F.coalesce("edits.kind", F.array())
    report = {
        "n_replaced": F.size(kinds).cast("bigint"),
        "kinds": F.sort_array(F.array_distinct(kinds)),
    }
    return replaced.select("row.doc_id", "text", *alias_columns(report))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    Each attempt generates one candidate per pending entity. Candidates that collide with a real entity or an assigned
    surrogate are rejected, and a duplicate candidate goes to the entity that sorts first. The rest retry. A format may
    have too few values for all its entities, so candidates get longer every ``ATTEMPTS_PER_LENGTH`` attempts, which
    guarantees termination.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    pending = materialize(entities.select("kind", "entity").distinct(), "entities")
    reserved = [pending.select(F.col("entity").alias("surrogate"))]
    assigned = []
    # Pass the key as a scalar subquery: literals are printed in query plans, but table rows are not.
    secret = entities.sparkSession.sql("VALUES (?)", args=[key]).scalar()
    for attempt in count():
        with_digest = pending.withColumn("digest", _keyed_digest(secret, attempt))
        candidates = with_digest.withColumn(
            "surrogate", with_pushdown_barrier(_generate_candidate(attempt))
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct("kind", "entity")).alias("owner")
        )
        accepted = deduplicated.join(
            reduce(DataFrame.union, reserved), "surrogate", "left_anti"
        )
        assigned.append(
            materialize(accepted.select("owner.*", "surrogate"), "surrogates")
        )
        reserved.append(assigned[-1].select("surrogate"))
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.union, assigned)
        pending = materialize(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti"), "entities"
        )


def _replace(docs: DataFrame, key: str) -> DataFrame:
    """Return each input ``row`` with its pseudonymised ``text`` and its ``edits`` (null if there are none)."""
    text = F.col("text").cast("string")
    row_key = F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("row_key")
    rows = docs.select(row_key, F.struct(*map(named, docs.columns)).alias("row"))
    mentions = materialize(
        _extract_mentions(docs.select(row_key, text.alias("text"))), "mentions"
    )
    with_surrogates = join_lookup(
        mentions, assign_surrogates(mentions, key), ["kind", "entity"]
    )
    edit = F.struct(
        "number",
        "kind",
        _match_formatting(F.col("mention"), F.col("surrogate")).alias("replacement"),
    )
    edits = with_surrogates.groupBy("row_key").agg(
        F.sort_array(F.collect_set(edit)).alias("edits"),
        F.first("names", ignorenulls=True).alias("names"),
    )
    original = F.col("row.text").cast("string")
    rewritten = _interleave(
        F.split(original, mention_pattern(F.col("names"))), F.col("edits.replacement")
    )
    new_text = F.when(F.col("edits").isNull(), original).otherwise(rewritten)
    return rows.join(edits, "row_key", "left").select(
        "row", "edits", new_text.alias("text")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention, numbered in text order. Only a text's first mention carries its name words."""
    with_names = texts.withColumn(
        "names", with_pushdown_barrier(extract_name_words(F.col("text")))
    )
    matches = F.regexp_extract_all("text", mention_pattern(F.col("names")), 0)
    mention, kind = F.col("mention"), F.col("kind")
    entity = (
        F.when(
            kind.isin(*_GROUPED_KINDS),
            F.concat_ws("", F.regexp_extract_all(mention, F.lit(_GROUP_MEMBER), 0)),
        )
        .when(kind.isin(*_CASE_SENSITIVE_KINDS), mention)
        .when(kind == SURNAME, F.lower(F.regexp_replace(mention, _FEMININE_ENDING, "")))
        .otherwise(F.lower(mention))
    )
    return (
        with_names.select(
            "row_key", "names", F.posexplode(matches).alias("number", "mention")
        )
        .withColumn("kind", classify_mention(mention, F.col("names")))
        .withColumns(
            {"entity": entity, "names": F.when(F.col("number") == 0, F.col("names"))}
        )
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.concat_ws(
        "",
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
    )


def _match_formatting(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, capitalisation and feminine ending to the surrogate."""
    kind = F.col("kind")
    ending = F.when(kind == SURNAME, F.regexp_extract(mention, _FEMININE_ENDING, 0))
    return (
        F.when(
            kind.isin(*_GROUPED_KINDS),
            _interleave(F.split(mention, _GROUP_MEMBER), F.split(surrogate, "")),
        )
        .when(kind.isin(*_CASE_SENSITIVE_KINDS), surrogate)
        .when(mention == F.upper(mention), F.upper(F.concat_ws("", surrogate, ending)))
        .when(
            kind.isin(*_CAPITALISED_KINDS),
            F.initcap(F.concat_ws("", surrogate, ending)),
        )
        .otherwise(surrogate)
    )


def _keyed_digest(key: Column, attempt: int) -> Column:
    """Return a keyed hash of ``kind`` and ``entity`` that cannot be predicted or reversed without the key."""
    message = F.concat_ws("\n", key, "kind", F.lit(attempt), "entity")
    return F.sha2(F.concat(key, F.sha2(message, 256)), 256)


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for ``kind`` and ``entity``, seeded by their ``digest``."""
    kind = F.col("kind")
    entity = F.col("entity")
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def sample(salt: Column | int, bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("digest", F.lit(salt)), F.lit(bound)).cast("int")

    def randomise_between(prefix: str, suffix: str = "") -> Column:
        parts = [
            F.regexp_extract(entity, rf"\A({prefix})(.*)({suffix})\z", group)
            for group in (1, 2, 3)
        ]
        return F.concat(
            parts[0],
            _randomise_characters(
                F.concat(parts[1], F.lit("0" * extra_length)), sample
            ),
            parts[2],
        )

    return (
        F.when(kind.isin(*NAME_KINDS), _generate_name(kind, entity, attempt, sample))
        .when(kind == "email", randomise_between("", r"\.[^.]+"))
        .when(kind == "phone", randomise_between(r"\+\d|"))
        .when(kind == "card", let(randomise_between(r"\d"), _with_luhn_digit))
        .when(kind == "iban", let(randomise_between("[A-Z]{2}"), _with_iban_digits))
        .when(
            kind == "street_address",
            _generate_street_address(entity, extra_length, sample),
        )
        .when(kind == "ipv4", _generate_ipv4(entity, extra_length, sample))
        .when(
            kind.isin("ipv6", "mac_address") | entity.rlike(r"\A[0-9a-f]{16,}\z"),
            _generate_hex(entity, extra_length, sample),
        )
        .when(kind == "access_key", randomise_between("AKIA|eyJ|[a-z]+[_-]"))
        .otherwise(randomise_between(""))
    )


def _sample_letter(
    alphabet: Column | str, salt: Column | int, sample: Sampler
) -> Column:
    return F.substring(F.lit(alphabet), sample(salt, F.length(F.lit(alphabet))) + 1, 1)


def _randomise_characters(value: Column, sample: Sampler) -> Column:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""
    alphabets = {r"\p{N}": digits}
    for name, script in SCRIPTS.items():
        letters = script.consonants + script.vowels
        alphabets |= {
            rf"[\p{{Is{name}}}&&\p{{Lu}}]": letters.upper(),
            rf"\p{{Is{name}}}": letters,
        }
    alphabets[r"\p{L}"] = ascii_lowercase

    def replace_char(character: Column, index: Column) -> Column:
        choices = [
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        ]
        return let(
            F.coalesce(*choices, character),
            lambda alphabet: _sample_letter(alphabet, index, sample),
        )

    return F.concat_ws("", F.transform(F.split(value, ""), replace_char))


def _generate_name(
    kind: Column, entity: Column, attempt: int, sample: Sampler
) -> Column:
    """Sample a listed name of the same kind and script; on retries, generate longer names with a suitable ending."""

    def sample_word(words_by_kind: dict[str, str]) -> Column:
        words = F.split(
            F.coalesce(
                *(
                    F.when(kind == name_kind, words)
                    for name_kind, words in words_by_kind.items()
                )
            ),
            " ",
        )
        return words[sample(-1, F.size(words))]

    def generate_for_script(name: str) -> Column:
        script = SCRIPTS[name]
        if attempt < _LISTED_NAME_ATTEMPTS:
            return sample_word(script.names)
        letters = [
            _sample_letter(script.vowels if i % 2 else script.consonants, i, sample)
            for i in range(2 * attempt + 2)
        ]
        return F.concat(*letters, sample_word(script.endings))

    non_latin = [
        F.when(entity.rlike(rf"\p{{Is{name}}}"), generate_for_script(name))
        for name in SCRIPTS
        if name != "Latin"
    ]
    return F.coalesce(*non_latin, generate_for_script("Latin"))


def _generate_street_address(
    entity: Column, extra_length: int, sample: Sampler
) -> Column:
    """Generate an address with a pronounceable street name, preserving the house number length and street type."""
    latin = SCRIPTS["Latin"]

    def replace_char(character: Column, index: Column) -> Column:
        alphabet = (
            F.when(index == 0, digits[1:])
            .when(character.rlike(r"\d"), digits)
            .when(character.rlike(f"[{latin.consonants}]"), latin.consonants)
            .when(character.rlike(r"\p{L}"), latin.vowels)
            .otherwise(character)
        )
        return _sample_letter(alphabet, index, sample)

    address, street_type = (
        F.regexp_extract(entity, rf"(?i)(.*)( (?:{STREET_TYPES}))\z", group)
        for group in (1, 2)
    )
    return F.concat_ws(
        "",
        F.transform(
            F.split(F.concat(F.lit("0" * extra_length), address), ""), replace_char
        ),
        street_type,
    )


def _generate_ipv4(entity: Column, extra_length: int, sample: Sampler) -> Column:
    """Generate octets with the original digit counts, falling back to any octets and finally to more than four."""

    def sample_octet(original: Column, index: Column) -> Column:
        if extra_length:
            return sample(index, 256)
        width = F.length(original)
        return (
            F.when(width == 1, 1 + sample(index, 9))
            .when(width == 2, 10 + sample(index, 90))
            .otherwise(100 + sample(index, 155))
        )

    octets = F.split(F.concat(entity, F.lit(".0" * (extra_length - 1))), r"\.")
    return F.concat_ws(".", F.transform(octets, sample_octet).cast("array<string>"))


def _generate_hex(entity: Column, extra_length: int, sample: Sampler) -> Column:
    def replace_char(character: Column, index: Column) -> Column:
        return F.when(character == ":", character).otherwise(
            _sample_letter("0123456789abcdef", index, sample)
        )

    return F.concat_ws(
        "",
        F.transform(
            F.split(F.concat(entity, F.lit("0" * extra_length)), ""), replace_char
        ),
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the number's last digit with the Luhn check digit."""
    body = F.left(number, F.length(number) - 1)
    weighted = F.transform(
        F.split(F.reverse(body), ""),
        lambda digit, i: F.when(i % 2 == 0, F.translate(digit, digits, "0246813579"))
        .otherwise(digit)
        .cast("int"),
    )
    return F.concat(
        body,
        F.pmod(-F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x), 10).cast(
            "string"
        ),
    )


def _with_iban_digits(iban: Column) -> Column:
    """Replace the IBAN's third and fourth characters with the ISO 7064 check digits."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.instr(F.lit(digits + ascii_uppercase), character) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
