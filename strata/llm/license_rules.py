"""Signature rules for detecting licenses and rights-reserved notices.

Each pattern is a regular expression over whole normalised words separated by single spaces, so "GPL-2.0+" becomes
``gpl 2 0``. A pattern must match a bounded number of words, and every match must contain the rule's keyword as a whole
word. Labels are lowercase SPDX identifiers, or the license family name when no version is stated.
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Precedence of each signature type. When two matches overlap, the higher priority wins."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    TAG = 5
    DENIAL = 6


# Confidence that a matching text is covered by the license rather than just mentioning it.
CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.VERSION: 0.8,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


class LicenseRule(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses overlapping matches."""

    priority: Priority
    label: str | None
    keyword: str
    pattern: str


def _build_rules(
    priority: Priority, signatures: Iterable[tuple[str | None, str, str]]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(priority, *signature) for signature in signatures)


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = (
    f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)"
)
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_SPDX = "spdx license identifier"
_UNDER = "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"

# Unversioned names of the three most common license families, which reports count separately.
FAMILY_NAMES = _build_rules(
    Priority.NAME,
    [
        ("mit", "license", "mit license"),
        ("apache", "apache", "apache license"),
        ("gpl", "general", "general public license"),
    ],
)

_NEGATIONS = [
    (
        None,
        "under",
        f"(?:not|never|isn t|no longer) {_UNDER}(?:[^ ]+ ){{1,4}}?{_LICENSE}",
    ),
    (
        None,
        "under",
        f"(?:not|never|isn t|no longer) {_UNDER}(?:gnu )?(?:[al]?gpl(?:v[23])?|mit|bsd|apache|mpl|cc by)",
    ),
    (
        None,
        "domain",
        "(?:not|never|isn t|no longer) (?:in |part of )?(?:the )?public domain",
    ),
    (None, "domain", "public domain (?:names?|registr(?:y|ar))"),
    (None, "license", "mit license (?:plates?|office)"),
    (None, "proprietary", "(?:not|non) proprietary(?: software| and confidential)?"),
    (None, "cc", "cc by (?:e ?mail|mistake|default|accident)"),
]

_TAGS = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
]

# Excerpts from the license texts and their canonical URLs.
_LICENSE_TEXTS = [
    (
        "agpl-3.0",
        "network",
        "specifically designed to ensure cooperation with the community in the case of network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "artistic",
        "semblance",
        "maintains some semblance of artistic control over the development of the package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,16}?may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "cc0-1.0",
        "waived",
        "waived all copyright and related (?:or|and) neighbou?ring rights",
    ),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    (
        "cecill",
        "cecill",
        f"governed by the cecill(?: [bc])? {_LICENSE} under french law",
    ),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2.0",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    (
        "hpnd",
        "documentation",
        "permission to use copy modify (?:and )?distribute this software and its documentation",
    ),
    (
        "isc",
        "fee",
        "copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "includes software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("public-domain", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("wtfpl", "want", f"do what the [^ ]+ you want to public {_LICENSE}"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# License names that include a version or appear in a grant such as "licensed under ...".
_VERSIONS = [
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "afl-3.0",
        "academic",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("agpl-3.0", "affero", f"affero (?:{_GPL}|gpl) {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_UNDER}|{_LICENSE} )apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}(?: {_VERSION_PREFIX}1 0 0)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause"),
    ("bsd-2-clause", "bsd", "(?:2 clause|two clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause"),
    ("bsd-3-clause", "bsd", "(?:3 clause|three clause|new|modified|revised) bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause"),
    ("bsd-4-clause", "bsd", f"(?:4 clause|four clause|original) bsd {_LICENSE}"),
    ("0bsd", "bsd", "(?:0|zero) clause bsd"),
    ("0bsd", "bsd", "bsd zero clause"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1(?: 0)?)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?"),
    ("cc0-1.0", "cc0", "cc0 (?:1 0|universal)"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa [1-4] [05]"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cdla-permissive", "cdla", "cdla permissive(?: [12] 0)?"),
    ("cdla-sharing", "cdla", "cdla sharing(?: 1 0)?"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cpl-1.0", "common", f"common public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    (
        "gfdl-1.2",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_BY_FSF}(?:version |v)1(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_OR_LATER}"),
    ("gpl-2.0", "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_OR_LATER}"),
    ("gpl-3.0", "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.0-or-later",
        "general",
        f"(?:library|lesser) {_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "general",
        f"(?:library|lesser) {_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}2 1 {_OR_LATER}"),
    ("lgpl-2.1", "lesser", f"lesser (?:{_GPL}|gpl) {_BY_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("lgpl-3.0", "lesser", f"lesser (?:{_GPL}|gpl) {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lppl-1.3c",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3c?",
    ),
    ("mit-0", "mit", f"(?:{_UNDER})?mit no attribution"),
    ("mit", "mit", f"{_UNDER}mit(?: {_LICENSE})?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("odbl-1.0", "odbl", f"odbl {_VERSION_PREFIX}1 0"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("osl-3.0", "open", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("php-3.01", "php", f"version 3 01 of the php {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE} {_VERSION_PREFIX}2"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}(?: {_VERSION_PREFIX}1)?"),
    (
        "upl-1.0",
        "permissive",
        f"universal permissive {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} {_VERSION_PREFIX}2 1"),
]

_NAMES = [
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("apache", "apache", f"apache (?:licence|software {_LICENSE})"),
    ("artistic", "perl", f"perl artistic {_LICENSE}"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-by", "commons", "creative commons attribution"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|reconocimiento|atribución)",
    ),
    ("cc-by", "cc", f"cc by {_LICENSE}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("cecill", "cecill", f"cecill (?:[bc] |free software )?{_LICENSE}"),
    (
        "commons-clause",
        "commons",
        f"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
    ),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("fal", "art", f"free art {_LICENSE}"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gnu", f"gnu (?:gpl|public {_LICENSE})"),
    ("gpl", "publique", "licence publique générale"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "gnu", "gnu (?:lgpl|lesser gpl)"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "mit", f"mit (?:licence|licen[sc]ed|(?:style|x11|expat) {_LICENSE})"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|shield|strict|small business|free trial) {_LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "proprietary", "confidential and proprietary"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
]

_HINTS = [
    ("agpl", "agpl", "agpl"),
    ("cc0-1.0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("mit", "license", "license mit"),
    (
        "no-mining",
        "mining",
        "(?:rights for|reserves? the right to|no) text and data mining",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for|may not be used for) commercial (?:use|purposes)",
    ),
    ("proprietary", "internal", "for internal use only"),
    ("public-domain", "domain", "public domain"),
    ("wtfpl", "wtfpl", "wtfpl"),
]

RULES = (
    *_build_rules(Priority.DENIAL, _NEGATIONS),
    *_build_rules(Priority.TAG, _TAGS),
    *_build_rules(Priority.WORDING, _LICENSE_TEXTS),
    *_build_rules(Priority.VERSION, _VERSIONS),
    *FAMILY_NAMES,
    *_build_rules(Priority.NAME, _NAMES),
    *_build_rules(Priority.HINT, _HINTS),
)
