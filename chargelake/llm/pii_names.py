"""Detection patterns for person names, and the name pools that surrogates are sampled from.

A person name is a title or a known given name plus all consecutive capitalised words and initials after it, including
particles such as "van der". The start condition is deliberately conservative, and only cased scripts are supported.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from chargelake.llm.expressions import let, matches_of
from chargelake.llm.pii_identifiers import seeded_randint

# Common given names, by script and gender.
GIVEN_NAMES = {
    "latin female": """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chiara Chloé Claire Claudia Elena
        Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucía Margaret Maria María Marie Marta Mary Monika Nancy Nathalie Olivia Patricia Paula Petra Priya Rachel
        Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula""",
    "latin male": """Ahmed Alejandro Andreas Andrew Anthony Antoine Antonio Carlos Charles Christopher Daniel David
        Diego Edward Francisco François George Giovanni Hans Henry Jacques James Javier John Jorge José Joseph Juan
        Jürgen Kevin Klaus Luis Lukas Manuel Marco Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Pedro Peter
        Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""",
    "cyrillic female": "Анна Анастасия Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей Юрий",
    "greek female": "Αγγελική Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    "greek male": "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Μιχαήλ Νικόλαος Παναγιώτης Χρήστος",
}

# Common family names. Gendered names are listed in their masculine form.
_LATIN_FAMILY_NAMES = """Adams Alvarez Baker Bauer Becker Bennett Bernard Bianchi Brooks Campbell Carter Castro Clarke
    Cooper Costa Davies Dubois Durand Evans Ferrari Fischer Foster Fournier Garcia Girard Gomez Harris Hoffmann Hughes
    Jansen Jensen Keller Khan Klein Kowalski Lambert Laurent Lopez Mercier Meyer Mitchell Moreau Moreno Morgan Murphy
    Navarro Nguyen Novak Ortega Parker Patel Ramos Reed Richter Romero Rossi Ruiz Santos Schmidt Schneider Silva Smith
    Taylor Torres Turner Wagner Walker Weber Wilson""".split()
_CYRILLIC_FAMILY_NAMES = "Васильев Волков Егоров Иванов Козлов Кузнецов Лебедев Морозов Новиков Орлов Петров Попов".split()
_GREEK_FAMILY_NAMES = "Αθανασίου Αλεξίου Αντωνίου Βασιλείου Γεωργίου Δημητρίου Ιωάννου Νικολάου Οικονόμου Σταύρου".split()

FAMILY_NAMES = {
    "latin female": _LATIN_FAMILY_NAMES,
    "latin male": _LATIN_FAMILY_NAMES,
    "cyrillic female": [name + "а" for name in _CYRILLIC_FAMILY_NAMES],
    "cyrillic male": _CYRILLIC_FAMILY_NAMES,
    "greek female": _GREEK_FAMILY_NAMES,
    "greek male": _GREEK_FAMILY_NAMES,
}

_TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Signora Госпожа".split(),
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Signor Господин".split(),
    "any": "Dr Prof Professor".split(),
}

_ALL_TITLES = [title for titles in _TITLES.values() for title in titles]
_GENDER_BY_GIVEN_NAME = {
    name: group.split()[1]
    for group, names in GIVEN_NAMES.items()
    for name in names.split()
}

NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_TITLE_PATTERN = rf"(?:{'|'.join(_ALL_TITLES)})\.? "
_PARTICLE_PATTERN = (
    r"(?:v[ao]n(?: de[nr]?)?|de(?: las?| los)?|del|della|d[aiu]|dos|bin|ibn) "
)
_NAME_PART_PATTERN = rf"(?:(?:{_PARTICLE_PATTERN})?{NAME_WORD_PATTERN}|\p{{Lu}}(?=\.| \p{{Lu}}))(?![\p{{L}}\p{{N}}])"
# The lookahead rejects most words before the long alternations are tried. A later title starts a new person match.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? (?:{_PARTICLE_PATTERN})?\p{{Lu}})"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}+|(?:{'|'.join(_GENDER_BY_GIVEN_NAME)}) ){_NAME_PART_PATTERN}"
    rf"(?:(?: |(?<=\p{{Lu}})\. ?)(?!{_TITLE_PATTERN}\p{{Lu}}){_NAME_PART_PATTERN})*+"
)
# A single capital may be an initial if it directly follows the previous match, or precedes a full stop and a capital.
INITIAL_PATTERN = r"\p{Lu}(?:(?<=\G[. ]{1,2}.)(?=\.| \p{Lu})|(?=\. ?\p{Lu}))"


def _build_name_pools() -> dict[str, list[str]]:
    pools = {f"given {group}": names.split() for group, names in GIVEN_NAMES.items()}
    pools |= {f"family {group}": names for group, names in FAMILY_NAMES.items()}
    pools |= {
        f"initial {group}": sorted({name[0] for name in names.split()})
        for group, names in GIVEN_NAMES.items()
    }
    for style in [
        style.removesuffix(" female") for style in pools if style.endswith(" female")
    ]:
        pools[f"{style} any"] = sorted(
            {*pools[f"{style} female"], *pools[f"{style} male"]}
        )
    return pools


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def name_parts(person: Column) -> Column:
    """Split a ``PERSON_PATTERN`` match into names and initials, as structs of ``word`` and name pool ``style``."""
    genders = _GENDER_BY_GIVEN_NAME | {
        title: gender for gender in ("female", "male") for title in _TITLES[gender]
    }
    gender_hints = transform(
        split(person, r"\.? "),
        lambda word: _json_literal(genders, "map<string, string>")[word],
    )
    suffix_gender = when(person.rlike("(?:ва|на|ая)$"), "female").when(
        person.rlike("(?:ов|ев|ин|ий)$"), "male"
    )
    gender = coalesce(
        get(F.filter(gender_hints, lambda hint: hint.isNotNull()), 0),
        suffix_gender,
        lit("any"),
    )

    def build_parts(words: Column, gender: Column) -> Column:
        def build_part(word: Column, index: Column) -> Column:
            is_given = (index < size(words) - 1) | (
                (size(words) == 1) & person.startswith("Sir ")
            )
            script = when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(
                word.rlike(r"\p{IsGreek}"), "greek"
            )
            role = (
                when(length(word) == 1, "initial")
                .when(is_given, "given")
                .otherwise("family")
            )
            style = concat_ws(" ", role, script.otherwise("latin"), gender)
            return struct(word.alias("word"), style.alias("style"))

        return transform(words, build_part)

    names = matches_of(
        regexp_replace(person, f"^(?:{_TITLE_PATTERN})+", ""), r"\p{Lu}[^ .]*"
    )
    return let(
        names,
        lambda words: let(
            gender, lambda inferred_gender: build_parts(words, inferred_gender)
        ),
    )


def generate_name(style: Column, seed: Column, n_parts: Column) -> Column:
    """Sample ``n_parts`` names from the pool for ``style`` and join them with hyphens."""

    def sample_names(pool: Column) -> Column:
        return transform(
            sequence(lit(1), n_parts),
            lambda index: pool[seeded_randint(size(pool), seed, index)],
        )

    return concat_ws(
        "-",
        let(
            _json_literal(_build_name_pools(), "map<string, array<string>>")[style],
            sample_names,
        ),
    )
