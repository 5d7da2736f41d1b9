"""Detection patterns and format-preserving surrogate generators for personal identifiers and secrets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from chargelake.llm.expressions import let, matches_of, total

# Replacement alphabet for each regex character class.
_ALPHABETS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    r"\p{N}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조",
    r"\p{IsHan}": "安白春东方光海华江金林明宁平青山天文西新阳云中",
    r"\p{L}": "àáâäçèéêëíîïñóôöúûü",
}


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier format: a ``lead`` pattern for the prefix to preserve, then a ``value`` pattern to replace.

    Values of one ``kind`` are the same entity if they are equal after lowercasing and removing ``spacing`` characters.
    ``draw`` generates a surrogate from such a normalised value and a seed. A normalised value that fails ``is_valid``
    is a false positive and is left unchanged.
    """

    kind: str
    value: str
    draw: Callable[[Column, Column], Column]
    lead: str = ""
    spacing: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def seeded_randint(
    upper_bound: Column | int, seed: Column, index: Column | int
) -> Column:
    """Return a pseudorandom integer in [0, ``upper_bound``), determined by ``seed`` and ``index``."""
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _random_char(alphabet: Column | str, seed: Column, index: Column | int) -> Column:
    return let(
        lit(alphabet),
        lambda chars: chars.substr(
            seeded_randint(length(chars), seed, index) + 1, lit(1)
        ),
    )


def scramble(value: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script. Hex values stay hex."""

    def scramble_characters(is_hex: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            alphabet_cases = (
                when(character.rlike(pattern), alphabet)
                for pattern, alphabet in _ALPHABETS.items()
            )
            alphabet = coalesce(
                when(is_hex & character.rlike("[a-f]"), "abcdef"), *alphabet_cases
            )
            return coalesce(_random_char(alphabet, seed, index), character)

        return concat_ws("", transform(matches_of(value, "(?s)."), replace_character))

    return let(value.rlike("^[0-9a-f:-]+$"), scramble_characters)


def _random_digits(count: Column, seed: Column) -> Column:
    return concat_ws(
        "",
        transform(
            sequence(lit(1), count),
            lambda index: _random_char("0123456789", seed, index),
        ),
    )


def _generate_email(address: Column, seed: Column) -> Column:
    return concat(
        scramble(regexp_extract(address, r".*\.", 0), seed),
        substring_index(address, ".", -1),
    )


def _generate_phone(number: Column, seed: Column) -> Column:
    first_digit = when(number.startswith("0"), "0").otherwise(
        _random_char("23456789", seed, 0)
    )
    return concat(first_digit, _random_digits(length(number) - 1, seed))


def _generate_ssn(number: Column, seed: Column) -> Column:
    return concat(
        _random_char("12345", seed, 0), _random_digits(length(number) - 1, seed)
    )


def _append_luhn_digit(body: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = lit("0246813579").substr(digit.cast("int") + 1, lit(1))
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    return concat(
        body,
        pmod(
            -total(transform(matches_of(reverse(body), r"\d"), apply_weight)), lit(10)
        ),
    )


def _is_luhn_valid(number: Column) -> Column:
    return number == _append_luhn_digit(left(number, length(number) - 1))


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the original two-digit network prefix and a valid Luhn check digit."""
    return let(
        concat(left(number, lit(2)), _random_digits(length(number) - 3, seed)),
        _append_luhn_digit,
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the original country code and valid mod-97 check digits."""
    country = left(iban, lit(2))

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            matches_of(concat(account, country, lit("00")), "."),
            lit(0),
            update_remainder,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(scramble(substr(iban, lit(5)), seed), build_iban)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        min_value, n_values = (
            lit(by_length)[length(original) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + seeded_randint(n_values, seed, index)).cast("string")

    return concat_ws(".", transform(split(address, r"\."), generate_octet))


_IPV4_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP_PATTERN = r"\p{XDigit}{1,4}+"
_IBAN_COUNTRY_PATTERN = "AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IS|IT|LI|LT|LU|LV|MC|MT|NL|NO|PL|PT|RO|SE|SI|SK|TR"
_SECRET_NAME_PATTERN = (
    "(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)

# If several formats match at the same position, the first takes precedence. Patterns must not have capturing groups.
IDENTIFIERS = (
    IdentifierFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _generate_email,
    ),
    IdentifierFormat("secret", r"[A-Z0-9]{16}", scramble, lead="AKIA|ASIA"),
    IdentifierFormat(
        "secret",
        r"[A-Za-z0-9][\w-]{19,}+",
        scramble,
        lead="gh[pousr]_|github_pat_|sk[-_]|xox[abp]-|AIza",
    ),
    IdentifierFormat(
        "secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", scramble, lead="eyJ"
    ),
    IdentifierFormat(
        "secret",
        r"""(?:(?<=[="'])|(?=[^\s\d]{0,64}+\d))[^\s"',;]{5,}[\p{L}\p{N}]""",
        scramble,
        lead=rf"""{_SECRET_NAME_PATTERN}["']? ?[:=] ?["']?""",
    ),
    IdentifierFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_COUNTRY_PATTERN})\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}}|[A-Z0-9]{{1,3}})?",
        _generate_iban,
        spacing=" ",
    ),
    IdentifierFormat(
        "card",
        r"(?<!\d\.)(?:\d{16}|[2-6]\d{3}(?:[ -]\d{4}){3})",
        _generate_card_number,
        spacing=" -",
        is_valid=_is_luhn_valid,
    ),
    IdentifierFormat(
        "card",
        r"(?<!\d\.)3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
        _generate_card_number,
        spacing=" -",
        is_valid=_is_luhn_valid,
    ),
    IdentifierFormat(
        "social_security", r"\d{3}-\d\d-\d{4}", _generate_ssn, spacing="-"
    ),
    IdentifierFormat(
        "ipv4",
        rf"(?=\d)(?<!\d\.){_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}(?!\.\d)",
        _generate_ipv4,
    ),
    IdentifierFormat(
        "ipv6",
        rf"{_IPV6_GROUP_PATTERN}(?:(?::{_IPV6_GROUP_PATTERN}){{7}}|(?<=\d)(?::{_IPV6_GROUP_PATTERN}){{0,5}}:(?::{_IPV6_GROUP_PATTERN}){{1,6}})",
        scramble,
    ),
    IdentifierFormat("mac", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", scramble),
    IdentifierFormat(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _generate_phone,
        lead=r"(?:\+?1[ .-]?)?",
        spacing=" .()-",
    ),
    IdentifierFormat(
        "phone",
        r"(?:[ .()-]{0,2}\d){7,12}",
        _generate_phone,
        lead=r"\+(?:[17]|\d\d)",
        spacing=" .()-",
    ),
)
