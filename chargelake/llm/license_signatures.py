"""Licence detection signatures, ordered from highest to lowest priority.

Patterns are regular expressions over normalized text: lower-cased words separated by single spaces. For example,
``GPL-3.0+`` becomes ``gpl 3 0``, and ``https://opensource.org/licenses/MIT`` becomes
``https opensource org licenses mit``. Matches start and end on word boundaries, and ``\\w+`` matches any word. Every
match must contain one of the signature's keywords as a whole word, because the prefilter skips texts without one.

Labels are lower-case SPDX identifiers where available, or the licence family if the text specifies no version.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Signature(NamedTuple):
    """A licence detection rule. A null ``label`` marks a negation, which only suppresses the matches it contains."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_LICENSE_PATTERN = "licen[sc]e"
_LICENSE_KEYWORDS = "license licence"
_GNU_GPL_PATTERN = f"(?:gnu )?general public {_LICENSE_PATTERN}"
_GNU_LGPL_PATTERN = (
    f"(?:gnu )?(?:lesser|library) (?:general )?public {_LICENSE_PATTERN}"
)
_GNU_AGPL_PATTERN = f"(?:gnu )?affero (?:general public {_LICENSE_PATTERN}|gpl)"
_GNU_FDL_PATTERN = f"(?:gnu )?free documentation {_LICENSE_PATTERN}"

# Literal phrases that are always reported, regardless of overlapping matches.
_BASE_ENTRIES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

_LICENSE_REFERENCE_PATTERN = (
    rf"(?: the)?(?: \w+){{1,4}}? {_LICENSE_PATTERN}(?: version)?(?: v?\d){{0,2}}"
)
_NEGATION_ENTRIES = [
    (
        None,
        _LICENSE_KEYWORDS,
        f"(?:not|no longer|never) (?:licen[sc]ed|released|distributed|available) under{_LICENSE_REFERENCE_PATTERN}",
    ),
    (
        None,
        _LICENSE_KEYWORDS,
        f"not (?:covered by|subject to|governed by){_LICENSE_REFERENCE_PATTERN}",
    ),
    (None, _LICENSE_KEYWORDS, f"(?:in)?compatible with{_LICENSE_REFERENCE_PATTERN}"),
]

# Distinctive sentences from the text of each licence.
_LICENSE_TEXT_ENTRIES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of(?: \w+){1,12}? may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "gpl-2.0",
        "freedom",
        f"{_GNU_GPL_PATTERN} is intended to guarantee your freedom to share and change free software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "designed to ensure cooperation with the community in the case of network server",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        "this version of the gnu lesser general public license incorporates the terms",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-pdm-1.0",
        "restrictions",
        "is free of known (?:copyright restrictions|restrictions under copyright law)",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:distribute and modify|and or distribute) it",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "ncsa",
        "hereby",
        r"permission is hereby granted free of charge(?: \w+){12,18}? to deal with the software",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "sleepycat",
        "accompanied",
        "must be accompanied by information on how to obtain complete source code",
    ),
    ("commons-clause", "commons", f"commons clause {_LICENSE_PATTERN} condition"),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE_PATTERN}",
    ),
]

# Licence URLs.
_OSI_URL_PATTERN = "opensource org licenses?"
_URL_ENTRIES = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", f"{_OSI_URL_PATTERN} mit(?: license)?"),
    ("mit", "license", "mit license org"),
    ("isc", "opensource", f"{_OSI_URL_PATTERN} isc"),
    ("bsd", "opensource", f"{_OSI_URL_PATTERN} bsd license"),
    ("zlib", "opensource", f"{_OSI_URL_PATTERN} zlib"),
    ("gpl", "gnu", r"gnu org (?:licenses|copyleft) gpl(?! \d)"),
    ("lgpl", "gnu", r"gnu org (?:licenses|copyleft) (?:lgpl|lesser)(?! \d)"),
    ("agpl", "gnu", r"gnu org licenses agpl(?! \d)"),
    ("gfdl", "gnu", r"gnu org (?:licenses|copyleft) fdl(?! \d)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsd-3-clause", "eclipse", "eclipse org org documents edl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("python", "python", "python org (?:psf|3) license"),
    ("php", "php", "php net license"),
    ("ruby", "ruby", "ruby lang org en about license"),
    ("perl", "perl", "dev perl org licenses"),
    ("openssl", "openssl", "openssl org source license"),
    ("postgresql", "postgresql", "postgresql org about licence"),
    ("curl", "curl", "curl (?:haxx )?se docs copyright"),
    ("unicode", "unicode", "unicode org (?:copyright|license)"),
    ("w3c", "w3", "w3 org consortium legal"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
]

# Versioned licences: label, keywords, full name pattern, abbreviation (unless it is a common word), versions.
_VERSIONED_FAMILIES = [
    ("agpl", "affero", _GNU_AGPL_PATTERN, "agpl", "1.0 3.0"),
    ("lgpl", "lesser library", _GNU_LGPL_PATTERN, "lgpl", "2.1 2.0 3.0"),
    ("gpl", _LICENSE_KEYWORDS, _GNU_GPL_PATTERN, "gpl", "1.0 2.0 3.0"),
    ("gfdl", "documentation", _GNU_FDL_PATTERN, "gfdl", "1.1 1.2 1.3"),
    (
        "apache",
        "apache",
        f"apache (?:software )?{_LICENSE_PATTERN}",
        None,
        "1.1 1.0 2.0",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_PATTERN}", "mpl", "1.1 1.0 2.0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_PATTERN}", "epl", "1.0 2.0"),
    (
        "eupl",
        "european",
        f"european union public {_LICENSE_PATTERN}",
        "eupl",
        "1.1 1.2 1.0",
    ),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE_PATTERN}",
        "cddl",
        "1.1 1.0",
    ),
    ("afl", "academic", f"academic free {_LICENSE_PATTERN}", "afl", "2.1 2.0 3.0"),
    (
        "osl",
        _LICENSE_KEYWORDS,
        f"open software {_LICENSE_PATTERN}",
        "osl",
        "2.1 2.0 3.0",
    ),
    ("artistic", "artistic", f"artistic {_LICENSE_PATTERN}", None, "1.0 2.0"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE_PATTERN}", "ofl", "1.1 1.0"),
    ("lppl", "latex", f"latex project public {_LICENSE_PATTERN}", "lppl", "1.2 1.3"),
    ("zpl", "zope", f"zope public {_LICENSE_PATTERN}", "zpl", "2.1 2.0"),
    ("apsl", "apple", f"apple public source {_LICENSE_PATTERN}", "apsl", "1.2 2.0"),
    (
        "cecill",
        "cecill",
        f"cecill(?: free software)? {_LICENSE_PATTERN}(?: agreement)?|licence cecill",
        "cecill",
        "2.1 2.0",
    ),
    ("odbl", "database", f"open database {_LICENSE_PATTERN}", "odbl", "1.0"),
    (
        "ecl",
        "educational",
        f"educational community {_LICENSE_PATTERN}",
        "ecl",
        "1.0 2.0",
    ),
    ("npl", "netscape", f"netscape public {_LICENSE_PATTERN}", None, "1.1 1.0"),
    (
        "mulanpsl",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE_PATTERN})",
        "mulanpsl",
        "1.0 2.0",
    ),
]

# Names and identifiers of individual licences.
_NAME_ENTRIES = [
    (
        "apache-2.0",
        "apache",
        f"(?:under(?: the)?|identifier) apache v?2(?: 0)?|apache v?2(?: 0)? {_LICENSE_PATTERN}d?",
    ),
    ("mit-0", "attribution identifier", "mit no attribution|identifier mit 0"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat)(?: x11| style)? {_LICENSE_PATTERN}d?",
    ),
    (
        "mit",
        "identifier licensed released",
        "(?:identifier|(?:licensed|released) under(?: the)?) mit",
    ),
    ("mit", "lizenz licence licencia", "mit lizenz|(?:sous licence|licencia) mit"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE_PATTERN}"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"bsd 2 clause|(?:2|two) clause bsd|(?:simplified bsd|freebsd) {_LICENSE_PATTERN}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd {_LICENSE_PATTERN}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|(?:original|old) bsd {_LICENSE_PATTERN}",
    ),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE_PATTERN}d?"),
    ("isc", "isc", f"isc {_LICENSE_PATTERN}d?|identifier isc"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE_PATTERN}|identifier zlib"),
    ("libpng", "libpng", f"libpng {_LICENSE_PATTERN}"),
    ("bsl-1.0", "boost bsl", f"boost software {_LICENSE_PATTERN}|bsl 1 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware beerware", f"beer ?ware {_LICENSE_PATTERN}"),
    ("x11", "x11", f"x11 {_LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa(?: open source)? {_LICENSE_PATTERN}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE_PATTERN}"),
    ("php", "php", f"php {_LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE_PATTERN}|same terms as ruby"),
    ("perl", "perl", "same terms as (?:the )?perl"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_PATTERN}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE_PATTERN}"),
    ("oldap", "openldap", f"openldap public {_LICENSE_PATTERN}"),
    ("curl", "curl", f"curl {_LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {_LICENSE_PATTERN}"),
    ("tcl", "tcl", f"tcl(?: tk)? {_LICENSE_PATTERN}"),
    ("icu", "icu", f"icu {_LICENSE_PATTERN}"),
    ("ftl", "freetype", f"freetype(?: project)? {_LICENSE_PATTERN}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE_PATTERN}"),
    ("sendmail", "sendmail", f"sendmail {_LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE_PATTERN}"),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE_PATTERN}",
    ),
    ("wxwindows", "wxwindows", f"wxwindows(?: library)? {_LICENSE_PATTERN}"),
    ("ms-pl", "microsoft pl", f"microsoft public {_LICENSE_PATTERN}|ms pl"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE_PATTERN}|ms rl"),
    (
        "cpl-1.0",
        f"{_LICENSE_KEYWORDS} cpl",
        f"common public {_LICENSE_PATTERN}|cpl 1 0",
    ),
    (
        "cpal-1.0",
        "attribution cpal",
        f"common public attribution {_LICENSE_PATTERN}|cpal 1 0",
    ),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE_PATTERN}"),
    ("qpl-1.0", "q qpl", f"q public {_LICENSE_PATTERN}|qpl 1 0"),
    ("spl-1.0", "sun", f"sun public {_LICENSE_PATTERN}"),
    ("sissl", "sun sissl", f"sun industry standards source {_LICENSE_PATTERN}|sissl"),
    ("lpl", "lucent", f"lucent public {_LICENSE_PATTERN}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("nokia", "nokia", f"nokia open source {_LICENSE_PATTERN}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE_PATTERN}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE_PATTERN}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE_PATTERN}"),
    ("rpsl-1.0", "realnetworks", f"realnetworks public source {_LICENSE_PATTERN}"),
    ("watcom-1.0", "watcom", f"open watcom public {_LICENSE_PATTERN}"),
    ("upl-1.0", "permissive upl", f"universal permissive {_LICENSE_PATTERN}|upl 1 0"),
    (
        "blueoak-1.0.0",
        "oak blueoak",
        f"blue oak model {_LICENSE_PATTERN}|blueoak 1 0 0",
    ),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE_PATTERN}"),
    ("aal", "assurance", f"attribution assurance {_LICENSE_PATTERN}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("liliq", "liliq québec", "licence libre du québec|liliq"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE_PATTERN}|ohl)"),
    ("tapr-ohl-1.0", "tapr", f"tapr (?:open hardware {_LICENSE_PATTERN}|ohl)"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE_PATTERN}"),
    ("ipa", "ipa", f"ipa font {_LICENSE_PATTERN}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE_PATTERN}"),
    ("bitstream-vera", "bitstream", f"bitstream vera(?: fonts?)? {_LICENSE_PATTERN}"),
    ("cc0-1.0", "cc0 commons", "cc0|creative commons zero"),
    ("cc-pdm-1.0", "domain", "public domain mark"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication and {_LICENSE_PATTERN}|pddl",
    ),
    (
        "odc-by",
        "commons odc",
        f"open data commons attribution {_LICENSE_PATTERN}|odc by",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) sharing",
    ),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    ("ogl-canada", "canada", f"open government {_LICENSE_PATTERN} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE_PATTERN}"),
    ("opl-uk-3.0", "parliament", f"open parliament {_LICENSE_PATTERN}"),
    (
        "nlod",
        "norwegian nlod",
        f"norwegian {_LICENSE_PATTERN} for open government data|nlod",
    ),
    ("etalab", "ouverte etalab", f"licence ouverte|etalab open {_LICENSE_PATTERN}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE_PATTERN}|licence art libre"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE_PATTERN}"),
    ("open-game", "game", f"open game {_LICENSE_PATTERN}"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE_PATTERN}"),
    (
        "arxiv",
        "arxiv",
        f"arxiv(?: org)?(?: perpetual)? non ?exclusive {_LICENSE_PATTERN}",
    ),
    ("sspl-1.0", "server sspl", f"server side public {_LICENSE_PATTERN}|sspl"),
    ("busl-1.1", "business busl", f"business source {_LICENSE_PATTERN}|busl 1 1"),
    ("elastic", "elastic", f"elastic {_LICENSE_PATTERN}"),
    ("fsl", "functional", f"functional source {_LICENSE_PATTERN}"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE_PATTERN}"),
    ("rsal", "redis", f"redis source available {_LICENSE_PATTERN}"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("parity", "parity", f"parity public {_LICENSE_PATTERN}"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE_PATTERN}"),
    (
        "openrail",
        "openrail rail responsible",
        f"open ?rail m|responsible ai {_LICENSE_PATTERN}",
    ),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu|gnu gpl",
    ),
]

# Low-confidence indicators of licensing or usage terms.
_HINT_ENTRIES = [
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("odbl", "odbl", "odbl"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE_PATTERN}|lizenz)|(?:licence|licencia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|de dominio público",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:united states|u s|us)(?: federal)? government",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "[Вв]се права защищены"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement eula", f"end user {_LICENSE_PATTERN} agreement|eula"),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|use)(?: \w+){1,10}? prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-mining",
        "mining",
        "(?:rights for|reserves? the right to use its content for) text and data mining",
    ),
    (
        "no-mining",
        "train training",
        "(?:may|must|shall) not be used (?:to train|for training)",
    ),
]


def _build_version_pattern(version: str) -> str:
    """Build a regex for a version that allows ".0" to be omitted but does not match a prefix of another version."""
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! \d))" if minor == "0" else f"{major} {minor}"


def _generate_versioned_entries() -> Iterator[tuple[str, str, str]]:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = f"(?: of the {_LICENSE_PATTERN})? or (?:at your option )?(?:any )?later"
    for family, family_keywords, name, abbreviation, versions in _VERSIONED_FAMILIES:
        for version in versions.split():
            version_pattern = _build_version_pattern(version)
            keywords = family_keywords
            pattern = rf"(?:{name})(?: \w+)??{publisher} (?:version |v ?)?{version_pattern}|version {version_pattern} of the (?:{name})"
            if abbreviation:
                pattern += f"|{abbreviation}(?: version | ?v ?| )?{version_pattern}"
                keywords += "".join(
                    f" {abbreviation}{suffix}"
                    for suffix in ("", "v", version[0], f"v{version[0]}")
                )
            if family.endswith(("gpl", "fdl")):
                yield f"{family}-{version}-or-later", keywords, f"(?:{pattern}){or_later}"
            yield f"{family}-{version}", keywords, pattern
        yield family, family_keywords, name


def _generate_creative_commons_entries() -> Iterator[tuple[str, str, str]]:
    term_patterns = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv(?:s|atives|ative works)",
    }
    for terms in ("nc sa", "nc nd", "nc", "sa", "nd", ""):
        family = f"cc by {terms}".strip().replace(" ", "-")
        conditions = "".join(
            f" (?:{term}|{term_patterns[term]})" for term in terms.split()
        )
        name = f"(?:cc|creative commons|creativecommons org licenses) (?:by|attribution){conditions}"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            pattern = f"{name}(?: {_LICENSE_PATTERN})?(?: version)? v?{_build_version_pattern(version)}"
            yield f"{family}-{version}", "cc commons creativecommons", pattern
        yield family, "cc commons creativecommons", name


def _build_signatures(
    confidence: float, entries: Iterable[tuple[str | None, str, str]]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in entries
    )


BASE_SIGNATURES = _build_signatures(0.7, _BASE_ENTRIES)

SIGNATURES = (
    *_build_signatures(0.0, _NEGATION_ENTRIES),
    *_build_signatures(1.0, _LICENSE_TEXT_ENTRIES),
    *_build_signatures(0.95, _URL_ENTRIES),
    *_build_signatures(
        0.9, [*_generate_versioned_entries(), *_generate_creative_commons_entries()]
    ),
    *_build_signatures(0.8, _NAME_ENTRIES),
    *_build_signatures(0.5, _HINT_ENTRIES),
)
