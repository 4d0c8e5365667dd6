"""Patterns for personally identifiable information (PII), and PII detection using built-in Spark functions.

Every quantifier in these patterns is bounded or possessive, so matching takes linear time on any input.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE_NAME, MALE_NAME, SURNAME)


class Script(NamedTuple):
    """A writing system's alphabet, with common names and name suffixes keyed by name kind."""

    consonants: str
    vowels: str
    names: dict[str, str]
    endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        "bcdfghjklmnpqrstvwxz",
        "aeiouy",
        {
            FEMALE_NAME: "alice anna barbara camille carmen claire elizabeth emily emma hannah isabel jane jennifer "
            "jessica julia katharina laura linda lucía margaret maria maría marie mary monika olivia patricia sarah "
            "sofia sophie susan ursula",
            MALE_NAME: "andreas antonio carlos charles daniel david francisco françois george jacques james javier "
            "john josé joseph juan jürgen klaus luis manuel matthew michael miguel nicolas paul peter pierre richard "
            "robert thomas william wolfgang",
            SURNAME: "becker bernard brown davis dubois durand fernández fischer garcía gómez hoffmann johnson jones "
            "lefebvre lópez martínez miller moreau müller rodríguez schmidt schneider smith taylor wagner wilson",
        },
        {
            FEMALE_NAME: "na lia ra ssa",
            MALE_NAME: "n rio las nd",
            SURNAME: "rson ler rez mont",
        },
    ),
    "Cyrillic": Script(
        "бвгджзклмнпрстфхцчш",
        "аеиоуыюя",
        {
            FEMALE_NAME: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE_NAME: "александр алексей андрей владимир дмитрий иван михаил николай пётр сергей",
            SURNAME: "волков иванов козлов кузнецов лебедев морозов петров попов смирнов соколов",
        },
        {FEMALE_NAME: "на лия ра", MALE_NAME: "н мир слав", SURNAME: "нов лев кин"},
    ),
    "Greek": Script(
        "βγδζθκλμνξπρτφχψ",
        "αεηιουω",
        {
            FEMALE_NAME: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
            MALE_NAME: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
            SURNAME: "αντωνίου βασιλείου γεωργίου δημητρίου νικολάου οικονόμου",
        },
        {
            FEMALE_NAME: "νη ρία λα",
            MALE_NAME: "νος ρης λας",
            SURNAME: "νίδου ρίου λάου",
        },
    ),
}

# Honorifics that precede a name. When two name words follow, the title determines the kind of the first.
TITLES = {
    FEMALE_NAME: r"Mrs\.?|Ms\.?|Miss|Frau|Sra\.|Srta\.|Señora|Mme\.?|Madame|Госпожа|Κυρία",
    MALE_NAME: r"Mr\.?|Herrn?|Sr\.|Señor|Monsieur|Господин|Κύριος",
    SURNAME: r"Dr\.|Prof\.",
}

# Street suffixes in English-language addresses.
STREET_TYPES = "Avenue|Boulevard|Drive|Lane|Road|Street|Terrace"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_ALPHANUMERIC = r"\p{L}\p{N}"
_DOMAIN = rf"(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}"

# Patterns that identify PII without surrounding context, in order of precedence.
PII_PATTERNS = {
    "email": rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@{_DOMAIN}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_HEXTET}(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}",
    "mac_address": "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
    "access_key": r"AKIA[A-Z0-9]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9_-]{20,}+"
    r"|(?<![_-])eyJ[A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]{8,}+){2}",
    "street_address": rf"[1-9]\d{{0,4}}+(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{STREET_TYPES})",
}
SECRET = "secret"

_ASSIGNED_SECRET = (
    r"(?<=[=:\"']|[=:] )(?<=(?i:token|secret|password|passwd|api_key|apikey)[\"']?\s?[=:]\s?[\"']?)"
    r"(?=[A-Za-z_+/-]{0,255}+\d|[A-Za-z]{24})[A-Za-z0-9_+/-]{8,}+"
)
_QUOTED_HEX_KEY = r"(?<=[\"'])[0-9a-fA-F]{32,}+"
_STARTS = f"(?<![{_ALPHANUMERIC}])"
_ENDS = f"(?![{_ALPHANUMERIC}])"
# Fast path: most words are just letters followed by a space or comma, so skip them without trying every pattern.
_NOT_PLAIN_WORD = r"(?!\p{L}{1,23}+[.,]?+\s)"
_VALUE_PATTERN = f"{_NOT_PLAIN_WORD}(?:{'|'.join([*PII_PATTERNS.values(), _ASSIGNED_SECRET, _QUOTED_HEX_KEY])})"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"


def known_names(kind: str) -> list[str]:
    """Return the known lowercase names of the given kind across all scripts."""
    return [name for script in SCRIPTS.values() for name in script.names[kind].split()]


def extract_name_words(text: Column) -> Column:
    """Extract the words of person names in ``text`` as a sorted array of ``(word, kind)`` structs.

    A name is matched when a known given name or a title is followed by one or two capitalized words.
    """
    given_names = "|".join(
        name.capitalize()
        for kind in (FEMALE_NAME, MALE_NAME)
        for name in known_names(kind)
    )
    titles = "|".join(TITLES.values())
    pattern = rf"(?=\p{{Lu}}\p{{Ll}}{{1,15}}+\.?+ \p{{Lu}}){_STARTS}(?:{titles}|{given_names})(?: {_NAME_WORD}){{1,2}}{_ENDS}"

    def parse_name(name: Column) -> Column:
        words = F.split(F.regexp_replace(name, f"^(?:{titles}) ", ""), " ")
        return F.transform(
            words,
            lambda word, index: F.struct(
                word.alias("word"), classify_word(name, word, index).alias("kind")
            ),
        )

    def classify_word(name: Column, word: Column, index: Column) -> Column:
        genders = (FEMALE_NAME, MALE_NAME)
        known_name_cases = [
            F.when(F.lower(word).isin(known_names(kind)), kind) for kind in genders
        ]
        title_cases = [
            F.when((index == 0) & name.rlike(rf"^(?:{TITLES[kind]}) \S+ "), kind)
            for kind in genders
        ]
        return F.coalesce(*known_name_cases, *title_cases, F.lit(SURNAME))

    names = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.sort_array(F.flatten(F.transform(names, parse_name)))


def mention_pattern(name_words: Column) -> Column:
    """Build a regex matching every PII mention in a text, given its ``extract_name_words`` result.

    Name words also match on their own and in uppercase.
    """
    longer_first = F.reverse(F.array_distinct(name_words["word"]))
    case_variants = F.transform(
        longer_first, lambda word: F.concat_ws("|", word, F.upper(word))
    )
    return F.concat(
        F.concat_ws("|", F.lit(f"{_STARTS}(?:{_VALUE_PATTERN}"), case_variants),
        F.lit(f"){_ENDS}"),
    )


def classify_mention(mention: Column, name_words: Column) -> Column:
    """Classify a mention as a name kind, a ``PII_PATTERNS`` key, or ``SECRET`` if only its context identifies it."""
    pattern_cases = [
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    name_matches = F.filter(
        name_words, lambda name: mention.isin(name["word"], F.upper(name["word"]))
    )
    return F.coalesce(F.get(name_matches, 0)["kind"], *pattern_cases, F.lit(SECRET))
