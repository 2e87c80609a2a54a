"""Pattern rules for license detection.

Each pattern is a regular expression over normalised text: ASCII letters lowercased, ASCII punctuation removed, and
words separated by one space, so "GPL-2.0+" becomes ``gpl 2 0``. Patterns match whole words; ``\\S+`` matches any word.
Each rule below is a (label, keywords, pattern) tuple. Every match must contain at least one of the keywords.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A pattern that detects the license ``label``. Rules without a label only suppress other matches.

    ``priority``, from 0 to 100, is how strongly a match indicates that the license applies.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int


def _build_rules(
    priority: int, *specs: tuple[str | None, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(label, tuple(keywords.split()), pattern, priority)
        for label, keywords, pattern in specs
    )


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v |v)?"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided|covered)"
_GENERAL_PUBLIC_LICENSE = f"general public {_LICENSE}"
_GPL = f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) {_GENERAL_PUBLIC_LICENSE}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero {_GENERAL_PUBLIC_LICENSE}(?: agpl)?"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}(?: gfdl)?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_ATTRIBUTION = "creative commons attribution"
_NC = "(?:noncommercial|non commercial)"
_SA = "(?:sharealike|share alike)"
_ND = "(?:noderivatives|noderivs|no derivatives|no derivative works)"

# Suppress false positives: phrases that mention a license without applying it.
DISCLAIMER_RULES = _build_rules(
    100,
    (
        None,
        "under",
        rf"(?:not|never|no longer) {_GRANTED} under (?:the terms of )?(?:the |an? )?\S+",
    ),
    (None, "incompatible", r"incompatible with (?:the )?\S+"),
    (None, "compatible", r"compatible with (?:the )?\S+"),
    (None, "compatible incompatible", r"[al]?gpl(?:v\d)? (?:in)?compatible"),
    (None, "unlike", r"unlike (?:the )?\S+"),
    (None, "instead", r"instead of (?:the )?\S+"),
    (None, "domain", r"not (?:yet )?in the public domain"),
    (None, "domain", r"public domain names?"),
    (None, "plate plates", rf"{_LICENSE} plates?"),
    (
        None,
        "formerly previously",
        rf"(?:formerly|previously) {_GRANTED} under (?:the )?\S+",
    ),
)

# Maps normalised SPDX identifier patterns to license labels.
_SPDX_IDENTIFIERS = {
    "0bsd": "0bsd",
    "afl 3 0": "afl-3",
    "agpl 3 0(?: only)?": "agpl-3",
    "agpl 3 0 or later": "agpl-3-or-later",
    "apache 1 1": "apache-1.1",
    "apache 2 0": "apache-2",
    "artistic 2 0": "artistic-2",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "bsd 4 clause": "bsd-4-clause",
    "bsl 1 0": "boost-1",
    "busl 1 1": "busl-1.1",
    "cc0 1 0": "cc0",
    "cddl 1 [01]": "cddl-1",
    "epl 1 0": "epl-1",
    "epl 2 0": "epl-2",
    "eupl 1 [12]": "eupl-1",
    "gpl 2 0(?: only)?": "gpl-2",
    "gpl 2 0 or later": "gpl-2-or-later",
    "gpl 3 0(?: only)?": "gpl-3",
    "gpl 3 0 or later": "gpl-3-or-later",
    "isc": "isc",
    "lgpl 2 1(?: only)?": "lgpl-2.1",
    "lgpl 2 1 or later": "lgpl-2.1-or-later",
    "lgpl 3 0(?: only)?": "lgpl-3",
    "lgpl 3 0 or later": "lgpl-3-or-later",
    "mit": "mit",
    "mit 0": "mit-0",
    "mpl 1 1": "mpl-1.1",
    "mpl 2 0": "mpl-2",
    "ms pl": "ms-pl",
    "ncsa": "ncsa",
    "odbl 1 0": "odbl-1",
    "ofl 1 1": "ofl-1.1",
    "postgresql": "postgresql",
    "(?:psf|python) 2 0": "psf-2",
    "sspl 1 0": "sspl-1",
    "unlicense": "unlicense",
    "upl 1 0": "upl-1",
    "wtfpl": "wtfpl",
    "zlib": "zlib",
}
SPDX_TAG_RULES = _build_rules(
    95,
    *(
        (label, "spdx", f"spdx license identifier {identifier}")
        for identifier, label in _SPDX_IDENTIFIERS.items()
    ),
)

# Clauses unique to the text of one license.
CLAUSE_RULES = _build_rules(
    90,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "boost-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("ofl-1.1", "font", "with reserved font names?"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "gpl-3",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "gpl-2",
        "freedom",
        "public license is intended to guarantee your freedom to share and change free software",
    ),
    (
        "agpl-3",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3",
        "incorporates",
        f"lesser {_GENERAL_PUBLIC_LICENSE} incorporates the terms and conditions of version 3 of the {_GPL}",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl-1", "cddl", "include this cddl header in each file"),
    ("artistic-1", "perl", "under the same terms as perl itself"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php-3", "php", "this product includes php software freely available from"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,8}is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# URLs of published licenses.
URL_RULES = _build_rules(
    85,
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Names that identify both the license and its version.
FULL_NAME_RULES = _build_rules(
    80,
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
    (
        "mit",
        "mit expat",
        f"under (?:the terms of )?(?:the |an? )?(?:mit|expat) {_LICENSE}",
    ),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licence", "sous (?:la )?licence mit"),
    ("mit", "licencia", "bajo (?:la )?licencia mit"),
    ("mit-0", "attribution", "mit no attribution"),
    (
        "apache-2",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION}2 0(?: {_LICENSE})?",
    ),
    ("apache-2", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2"),
    ("apache-2", "lizenz", f"apache lizenz {_VERSION}2"),
    ("apache-2", "licence licencia", "licenc(?:e|ia) apache (?:versi[oó]n )?2"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("gpl-1", "general", f"{_GPL} {_BY_FSF}{_VERSION}1"),
    ("gpl-2", "general", f"{_GPL} {_BY_FSF}{_VERSION}2"),
    ("gpl-3", "general", f"{_GPL} {_BY_FSF}{_VERSION}3"),
    ("gpl-2", "general", f"version 2 of the {_GPL}"),
    ("gpl-3", "general", f"version 3 of the {_GPL}"),
    ("gpl-2", "gpl gplv2 gpl2", f"(?:gpl {_VERSION}|gplv?)2"),
    ("gpl-3", "gpl gplv3 gpl3", f"(?:gpl {_VERSION}|gplv?)3"),
    (
        "gpl-2-or-later",
        "later newer",
        f"(?:{_GPL} {_BY_FSF}|gpl |gpl){_VERSION}2 (?:0 )?{_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "later newer",
        f"(?:{_GPL} {_BY_FSF}|gpl |gpl){_VERSION}3 (?:0 )?{_OR_LATER}",
    ),
    ("lgpl-2", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}2"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}2 1"),
    ("lgpl-3", "lesser library", f"{_LGPL} {_BY_FSF}{_VERSION}3"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"(?:lgpl {_VERSION}|lgplv?)2 1"),
    ("lgpl-3", "lgpl lgplv3 lgpl3", f"(?:lgpl {_VERSION}|lgplv?)3"),
    (
        "lgpl-2-or-later",
        "later newer",
        f"(?:{_LGPL} {_BY_FSF}|lgpl |lgpl){_VERSION}2 (?:0 )?{_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "later newer",
        f"(?:{_LGPL} {_BY_FSF}|lgpl |lgpl){_VERSION}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3-or-later",
        "later newer",
        f"(?:{_LGPL} {_BY_FSF}|lgpl |lgpl){_VERSION}3 (?:0 )?{_OR_LATER}",
    ),
    ("agpl-3", "affero", f"{_AGPL} {_BY_FSF}{_VERSION}3"),
    ("agpl-3", "agpl agplv3 agpl3", f"(?:agpl {_VERSION}|agplv?)3"),
    (
        "agpl-3-or-later",
        "later newer",
        f"(?:{_AGPL} {_BY_FSF}|agpl |agpl){_VERSION}3 (?:0 )?{_OR_LATER}",
    ),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_VERSION}1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_VERSION}1 3"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}2 0"),
    ("cpl-1", "common", f"common public {_LICENSE} {_VERSION}1"),
    ("cddl-1", "development", f"common development and distribution {_LICENSE}"),
    ("eupl-1", "european", f"european union public {_LICENSE}"),
    ("eupl-1", "eupl", f"eupl {_VERSION}1 [012]"),
    ("cecill-2", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION}2"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("0bsd", "bsd", "(?:bsd (?:zero|0) clause|(?:zero|0) clause bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:two|2) clause|(?:two|2) clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:three|3) clause|(?:three|3) clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:four|4) clause|(?:four|4) clause bsd)"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"original bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("isc", "isc", f"under (?:the terms of )?(?:the |an )?isc {_LICENSE}"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION}1"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION}2"),
    ("afl-3", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION}3"),
    ("osl-3", "software", f"open software {_LICENSE} (?:osl )?{_VERSION}3"),
    ("ecl-2", "educational", f"educational community {_LICENSE} {_VERSION}2"),
    ("boost-1", "boost", f"boost software {_LICENSE}"),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    (
        "php-3",
        "php",
        rf"(?:php {_LICENSE} {_VERSION}3|version 3 \d+ of the php {_LICENSE})",
    ),
    ("zpl-2", "zope", f"zope public {_LICENSE}"),
    ("lppl-1.3", "latex", f"latex project public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"university of illinois ncsa open source {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan-2", "mulan", f"mulan (?:permissive software {_LICENSE}|psl) {_VERSION}2"),
    ("blue-oak-1", "oak", f"blue oak model {_LICENSE}"),
    ("apsl-2", "apple", f"apple public source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION}2"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("commons-clause", "clause", f"commons clause {_LICENSE} condition"),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) (?:openrail|open rail)",
    ),
    ("odbl-1", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("cc-by", "cc", rf"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc0", "cc0", f"cc0 (?:1 0|{_LICENSE}|public domain)"),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-by", "commons", _ATTRIBUTION),
    ("cc-by-sa", "commons", f"{_ATTRIBUTION} {_SA}"),
    ("cc-by-nd", "commons", f"{_ATTRIBUTION} {_ND}"),
    ("cc-by-nc", "commons", f"{_ATTRIBUTION} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_ATTRIBUTION} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht kommerziell"),
    ("cc-by-sa", "partage", f"{_ATTRIBUTION} partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", f"{_ATTRIBUTION} pas (?:d |d’)utilisation commerciale"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartirigual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) nocomercial",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed|donated) (?:in|into|to) the public domain",
    ),
)

# Notices that reserve rights or restrict use.
RIGHTS_RESERVED_RULES = _build_rules(
    60,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-text-mining",
        "mining",
        "(?:including (?:those|rights)|rights (?:are )?reserved) for text and data mining",
    ),
)

# Ambiguous mentions: the version is unspecified, or the license may not apply.
MENTION_RULES = _build_rules(
    40,
    ("mit", "mit expat", f"(?:mit|expat) (?:style )?{_LICENSE}d?"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("gpl", "general", _GPL),
    ("gpl", "gpl", f"(?:gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl)"),
    ("lgpl", "lesser library lgpl", f"(?:{_LGPL}|lgpl)"),
    ("agpl", "affero agpl", f"(?:{_AGPL}|agpl)"),
    ("gfdl", "documentation gfdl", f"(?:{_GFDL}|gfdl)"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("unicode", "unicode", f"unicode {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"(?:beerware|beer ware) {_LICENSE}"),
    ("odbl-1", "odbl", "odbl"),
    ("cc0", "cc0", "cc0"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "in the public domain"),
)

LICENSE_RULES = (
    *DISCLAIMER_RULES,
    *SPDX_TAG_RULES,
    *CLAUSE_RULES,
    *URL_RULES,
    *FULL_NAME_RULES,
    *RIGHTS_RESERVED_RULES,
    *MENTION_RULES,
)
