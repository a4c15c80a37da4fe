"""License detection rules, in descending order of priority.

Each pattern is a regular expression matched against normalized text: lowercase tokens joined by single spaces, with
punctuation removed. For example, "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Patterns match whole tokens only. Labels
follow the SPDX identifiers.
"""

import re
from dataclasses import dataclass
from functools import cached_property

# Optional whole words can be dropped without affecting adjacent tokens. Any other group or character class makes the
# token that contains it variable, so that token cannot be a keyword.
_OPTIONAL_WORDS = re.compile(r"(?<![^ ])\([^()|]* \)\?|\( [^()|]*\)\?(?= |$|\( )")
_VARIABLE_PART = re.compile(r"\([^()]*\)|\[[^]]*\]| [?*{]")


@dataclass(frozen=True)
class Rule:
    """A license detection rule whose matches suppress overlapping matches of lower ``priority``.

    A rule without a label is used only for suppression. A base rule's label is reported even if its match is
    suppressed.
    """

    label: str | None
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False

    def __post_init__(self):
        if not self.keywords:
            raise ValueError(
                f"No word occurs in every match of '{self.pattern}', so the rule cannot be gated"
            )

    @cached_property
    def keywords(self) -> frozenset[str]:
        """Tokens required by every match. Texts missing any of them can skip the regex search."""
        simplified, changed = self.pattern, True
        while changed:
            simplified, changed = _OPTIONAL_WORDS.subn("", simplified)
            if not changed:
                simplified, changed = _VARIABLE_PART.subn("~", simplified, count=1)
        return frozenset(
            () if "|" in simplified else filter(str.isalnum, simplified.split(" "))
        )


_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "GRANTED": "(licen[sc]ed|released|distributed|published|available|covered|provided|offered)",
    "VERSION_": "(version |ver |v |v)?",
    "_OR_LATER": " or (at your option )?(any )?(later|newer|higher)( version)?",
    "BY_THE_FSF_": "(as published by the free software foundation )?(either )?",
    "GAP_": r"(\S+ ){0,12}?",
}


def _parse_rules(
    priority: int, confidence: float, table: str, is_base: bool = False
) -> list[Rule]:
    """Expand macros and parse each ``label pattern`` line into a rule. A dash means the rule has no label."""
    table = re.sub(
        "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match.group()], table
    )
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(label.strip("-") or None, pattern, priority, confidence, is_base)
        for label, pattern in rows
    ]


# Negations and false positives: phrases that contain a license name without granting that license.
_NEGATION_RULES = r"""
-  not GRANTED (under|by) (the terms of )?(the |a |an )?(gnu )?\S+
-  no longer GRANTED (under|by) (the terms of )?(the |a |an )?(gnu )?\S+
-  never( been)? GRANTED (under|by) (the terms of )?(the |a |an )?(gnu )?\S+
-  (isn|aren|wasn) t GRANTED (under|by) (the terms of )?(the |a |an )?(gnu )?\S+
-  incompatible with (the )?(gnu|[al]?gpl\S*|apache|mozilla|cc)
-  (not )?compatible with (the )?(gnu|[al]?gpl\S*|apache|mozilla|cc)
-  not( yet)? (in|part of) the public domain
-  public domain (name|names|registry|server)
-  cc by (e ?mail|mail|fax|post|courier|default|mistake|accident)
-  apache LICENSE plates?
-  (took|take|takes|taken|taking|some|little) artistic LICENSE
"""

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = r"""
0bsd               spdx license identifier 0bsd
afl-3.0            spdx license identifier afl 3 0
agpl-3.0           spdx license identifier agpl 3 0( only)?
agpl-3.0-or-later  spdx license identifier agpl 3 0 or later
apache-1.1         spdx license identifier apache 1 1
apache-2.0         spdx license identifier apache 2 0
artistic-2.0       spdx license identifier artistic 2 0
bsd-2-clause       spdx license identifier bsd 2 clause
bsd-3-clause       spdx license identifier bsd 3 clause
bsd-4-clause       spdx license identifier bsd 4 clause
bsl-1.0            spdx license identifier bsl 1 0
busl-1.1           spdx license identifier busl 1 1
cc-by-4.0          spdx license identifier cc by 4 0
cc-by-sa-4.0       spdx license identifier cc by sa 4 0
cc0-1.0            spdx license identifier cc0 1 0
cddl-1.0           spdx license identifier cddl 1 0
epl-1.0            spdx license identifier epl 1 0
epl-2.0            spdx license identifier epl 2 0
eupl-1.2           spdx license identifier eupl 1 2
gpl-2.0            spdx license identifier gpl 2 0( only)?
gpl-2.0-or-later   spdx license identifier gpl 2 0 or later
gpl-3.0            spdx license identifier gpl 3 0( only)?
gpl-3.0-or-later   spdx license identifier gpl 3 0 or later
isc                spdx license identifier isc
lgpl-2.1           spdx license identifier lgpl 2 1( only)?
lgpl-2.1-or-later  spdx license identifier lgpl 2 1 or later
lgpl-3.0           spdx license identifier lgpl 3 0( only)?
lgpl-3.0-or-later  spdx license identifier lgpl 3 0 or later
mit                spdx license identifier mit
mit-0              spdx license identifier mit 0
mpl-2.0            spdx license identifier mpl 2 0
ms-pl              spdx license identifier ms pl
ofl-1.1            spdx license identifier ofl 1 1
unlicense          spdx license identifier unlicense
zlib               spdx license identifier zlib
"""

# Passages unique to the text of one license.
_PASSAGE_RULES = r"""
agpl-3.0       remote network interaction use with the gnu general public LICENSE
apache-2.0     terms and conditions for use reproduction and distribution
apache-2.0     licen[sc]ed to the apache software foundation (asf )?under one or more contributor LICENSE agreements
artistic-2.0   the copyright holder maintains some artistic control over the development of that package
beerware       you think this stuff is worth it you can buy me a beer
bsd            redistribution and use in source and binary forms with or without modifications? are permitted
bsd-3-clause   neither the name of GAP_nor the names of (its|their) contributors may be used to endorse
bsd-4-clause   all advertising materials mentioning features or use of this software must display
bsl-1.0        permission is hereby granted free of charge to any person or organization obtaining a copy
cc0-1.0        has waived all copyright and related or neighbou?ring rights
epl            the accompanying program is provided under the terms of this eclipse public LICENSE
fsfap          copying and distribution of this file with or without modification are permitted in any medium
gfdl           with no invariant sections no front cover texts and no back cover texts
hpnd           permission to use copy modify (and )?distribute (and sell )?this software and its documentation
isc            permission to use copy modify and (or )?distribute this software for any purpose with or without fee
json           the software shall be used for good not evil
mit            permission is hereby granted free of charge to any person obtaining a copy
mit            notice shall be included in all copies or substantial portions of the software
mpl-2.0        if a copy of the mpl was not distributed with this file
ms-pl          this LICENSE governs use of the accompanying software
ncsa           to deal with the software without restriction
ofl-1.1        neither the font software nor any of its individual components
postgresql     for any purpose without fee and without a written agreement is hereby granted
psf-2.0        this LICENSE agreement is between the python software foundation
unlicense      free and unencumbered software released into the public domain
zlib           the origin of this software must not be misrepresented
zlib           altered source versions must be plainly marked as such
proprietary    no part of this (publication|book|work|document|website) may be reproduced
proprietary    unauthori[sz]ed (copying|reproduction|distribution) GAP_is (strictly )?prohibited
proprietary    may not be (copied|reproduced|published) GAP_without (the )?(prior |express )?written permission
"""

# URLs where the licenses are published.
_URL_RULES = r"""
agpl-3.0         gnu org licenses agpl( 3 0)?
apache-2.0       apache org licenses license 2 0
bsd-2-clause     opensource org licenses? bsd 2 clause
bsd-3-clause     opensource org licenses? bsd 3 clause
bsl-1.0          boost org license 1 0
cc-by            creativecommons org licenses by
cc-by-nc         creativecommons org licenses by nc
cc-by-nc-nd      creativecommons org licenses by nc nd
cc-by-nc-sa      creativecommons org licenses by nc sa
cc-by-nd         creativecommons org licenses by nd
cc-by-sa         creativecommons org licenses by sa
cc0-1.0          creativecommons org publicdomain zero
epl-1.0          eclipse org legal epl v10
epl-2.0          eclipse org legal epl (2 0|v20)
gfdl             gnu org (licenses|copyleft) fdl
gpl              gnu org (licenses|copyleft) gpl
gpl-2.0          gnu org licenses (old licenses )?gpl 2 0
gpl-3.0          gnu org licenses gpl 3 0
lgpl             gnu org (licenses lgpl|copyleft lesser)
lppl             latex project org lppl
mit              opensource org licenses? mit( license)?
mpl-2.0          mozilla org (en us )?mpl 2 0
odbl-1.0         opendatacommons org licenses odbl
odc-by-1.0       opendatacommons org licenses by
ofl-1.1          scripts sil org ofl
ogl-uk           nationalarchives gov uk doc open government licence
public-domain    creativecommons org publicdomain mark
unlicense        unlicense org
"""

# Versioned license names.
_VERSION_RULES = r"""
afl-2.1            academic free LICENSE (afl )?VERSION_2 1
afl-3.0            academic free LICENSE (afl )?VERSION_3( 0)?
agpl-3.0           (gnu )?affero (general public LICENSE|gpl) BY_THE_FSF_VERSION_3( 0)?
agpl-3.0           (gnu )?agpl VERSION_3( 0)?
agpl-3.0           agplv3
agpl-3.0-or-later  (gnu )?affero (general public LICENSE|gpl) BY_THE_FSF_VERSION_3( 0)?( of the LICENSE)?_OR_LATER
apache-1.1         apache (software )?LICENSE VERSION_1 1
apache-2.0         apache (software |public )?LICENSE VERSION_2( 0)?
apache-2.0         apache VERSION_2( 0)? LICENSEd?
apache-2.0         under (the )?apache VERSION_2 0
apsl-2.0           apple public source LICENSE VERSION_2( 0)?
artistic-1.0       artistic LICENSE VERSION_1 0
artistic-2.0       artistic LICENSE VERSION_2( 0)?
bsd-2-clause       (2|two) clause bsd( LICENSE)?
bsd-2-clause       bsd (2|two) clause( LICENSE)?
bsd-3-clause       (3|three) clause bsd( LICENSE)?
bsd-3-clause       bsd (3|three) clause( LICENSE)?
bsd-4-clause       (4|four) clause bsd( LICENSE)?
bsd-4-clause       bsd (4|four) clause( LICENSE)?
bsl-1.0            boost software LICENSE VERSION_1 0
busl-1.1           business source LICENSE VERSION_1 1
cc-by-2.0          cc by 2 0
cc-by-2.5          cc by 2 5
cc-by-3.0          cc by 3 0
cc-by-3.0          creative commons attribution (LICENSE )?3 0
cc-by-4.0          cc by 4 0
cc-by-4.0          creative commons attribution (LICENSE )?4 0
cc-by-nc-3.0       cc by nc 3 0
cc-by-nc-4.0       cc by nc 4 0
cc-by-nc-4.0       attribution non ?commercial 4 0
cc-by-nc-nd-3.0    cc by nc nd 3 0
cc-by-nc-nd-4.0    cc by nc nd 4 0
cc-by-nc-nd-4.0    attribution non ?commercial no ?deriv(ative)?s 4 0
cc-by-nc-sa-3.0    cc by nc sa 3 0
cc-by-nc-sa-4.0    cc by nc sa 4 0
cc-by-nc-sa-4.0    attribution non ?commercial share ?alike 4 0
cc-by-nd-3.0       cc by nd 3 0
cc-by-nd-4.0       cc by nd 4 0
cc-by-nd-4.0       attribution no ?deriv(ative)?s 4 0
cc-by-sa-2.0       cc by sa 2 0
cc-by-sa-2.5       cc by sa 2 5
cc-by-sa-3.0       cc by sa 3 0
cc-by-sa-3.0       attribution share ?alike (LICENSE )?3 0
cc-by-sa-4.0       cc by sa 4 0
cc-by-sa-4.0       attribution share ?alike (LICENSE )?4 0
cc0-1.0            cc0 1 0( universal)?( public domain dedication)?
cddl-1.0           common development and distribution LICENSE (cddl )?VERSION_1 0
cddl-1.1           common development and distribution LICENSE (cddl )?VERSION_1 1
cecill-2.1         cecill (LICENSE )?VERSION_2 1
ecl-2.0            educational community LICENSE VERSION_2 0
elastic-2.0        elastic LICENSE VERSION_2( 0)?
epl-1.0            eclipse public LICENSE (epl )?VERSION_1( 0)?
epl-2.0            eclipse public LICENSE (epl )?VERSION_2( 0)?
eupl-1.1           eupl VERSION_1 1
eupl-1.2           eupl VERSION_1 2
gfdl-1.2           (gnu )?free documentation LICENSE VERSION_1 2
gfdl-1.3           (gnu )?free documentation LICENSE VERSION_1 3
gpl-1.0            gnu general public LICENSE BY_THE_FSF_VERSION_1( 0)?
gpl-2.0            gnu general public LICENSE BY_THE_FSF_VERSION_2( 0)?
gpl-2.0            version 2 of the gnu general public LICENSE
gpl-2.0            (gnu )?gpl VERSION_2( 0)?
gpl-2.0            gplv2
gpl-2.0-or-later   gnu general public LICENSE BY_THE_FSF_VERSION_2( 0)?( of the LICENSE)?_OR_LATER
gpl-2.0-or-later   (gnu )?gpl VERSION_2( 0)?_OR_LATER
gpl-2.0-or-later   gplv2_OR_LATER
gpl-3.0            gnu general public LICENSE BY_THE_FSF_VERSION_3( 0)?
gpl-3.0            version 3 of the gnu general public LICENSE
gpl-3.0            (gnu )?gpl VERSION_3( 0)?
gpl-3.0            gplv3
gpl-3.0-or-later   gnu general public LICENSE BY_THE_FSF_VERSION_3( 0)?( of the LICENSE)?_OR_LATER
gpl-3.0-or-later   (gnu )?gpl VERSION_3( 0)?_OR_LATER
gpl-3.0-or-later   gplv3_OR_LATER
lgpl-2.0           (gnu )?library general public LICENSE BY_THE_FSF_VERSION_2( 0)?
lgpl-2.1           (gnu )?lesser (general public LICENSE|gpl) BY_THE_FSF_VERSION_2 1
lgpl-2.1           (gnu )?lgpl VERSION_2 1
lgpl-2.1           lgplv2 1
lgpl-2.1-or-later  (gnu )?lesser (general public LICENSE|gpl) BY_THE_FSF_VERSION_2 1( of the LICENSE)?_OR_LATER
lgpl-3.0           (gnu )?lesser (general public LICENSE|gpl) BY_THE_FSF_VERSION_3( 0)?
lgpl-3.0           (gnu )?lgpl VERSION_3( 0)?
lgpl-3.0           lgplv3
lgpl-3.0-or-later  (gnu )?lesser (general public LICENSE|gpl) BY_THE_FSF_VERSION_3( 0)?( of the LICENSE)?_OR_LATER
lppl-1.3           latex project public LICENSE (either )?VERSION_1 3[abc]?
mpl-1.1            mozilla public LICENSE (mpl )?VERSION_1 1
mpl-1.1            mpl VERSION_1 1
mpl-2.0            mozilla public LICENSE (mpl )?VERSION_2( 0)?
mpl-2.0            mpl VERSION_2 0
mulanpsl-2.0       mulan (psl|permissive software LICENSE) VERSION_2
odbl-1.0           open database LICENSE (odbl )?VERSION_1 0
ofl-1.1            (sil )?open font LICENSE VERSION_1 1
ogl-uk-3.0         open government LICENSE VERSION_3( 0)?
osl-3.0            open software LICENSE (osl )?VERSION_3( 0)?
sspl-1.0           server side public LICENSE (sspl )?VERSION_1( 0)?
upl-1.0            universal permissive LICENSE (upl )?VERSION_1 0
zpl-2.1            zope public LICENSE (zpl )?VERSION_2 1
"""

# The four base phrases, whose labels are reported even when their matches are suppressed.
_BASE_PHRASE_RULES = r"""
gpl     gnu general public license
apache  apache license
cc-by   cc by
mit     mit license
"""

# Unversioned license names and rights-reserved notices.
_NAME_RULES = r"""
0bsd           zero clause bsd( LICENSE)?
afl            academic free LICENSE
agpl           (gnu )?affero (general public LICENSE|gpl)
agpl           (gnu )?agpl
apache         apache (software LICENSE|licence)
artistic       (perl )?artistic LICENSE
blueoak-1.0.0  blue oak model LICENSE
bsd            bsd (style |like )?LICENSEd?
bsd-2-clause   simplified bsd LICENSE
bsd-3-clause   (new|modified|revised) bsd LICENSE
bsl-1.0        boost (software )?LICENSE
busl-1.1       business source LICENSE
cc             creative commons( LICENSE)?
cc-by          creative commons (attribution|namensnennung|reconocimiento|atribución|attribuzione|paternité)
cc-by-nc       cc by nc
cc-by-nc       creative commons attribution non ?commercial
cc-by-nc-nd    cc by nc nd
cc-by-nc-nd    creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa    cc by nc sa
cc-by-nc-sa    creative commons attribution non ?commercial share ?alike
cc-by-nd       cc by nd
cc-by-nd       creative commons attribution no ?deriv(ative)?s
cc-by-sa       cc by sa
cc-by-sa       creative commons attribution share ?alike
cc-by-sa       creative commons namensnennung weitergabe unter gleichen bedingungen
cc0-1.0        cc0
cc0-1.0        creative commons (zero|cc0)
cddl           common development and distribution LICENSE
cdla           community data LICENSE agreement
cecill         cecill( [bc])?
cpl-1.0        common public LICENSE
epl            eclipse public LICENSE
etalab         licence ouverte
eupl           european union public LICENSE
gfdl           (gnu )?free documentation LICENSE
gfdl           gfdl
gpl            (gnu )?general public LICENSE
gpl            gnu (gpl|public LICENSE)
gpl            under (the )?(gnu )?gpl
gpl            licence publique générale( gnu)?
gpl            licencia pública general( de gnu)?
isc            isc LICENSE
lgpl           (gnu )?lesser (general public LICENSE|gpl)
lgpl           (gnu )?library general public LICENSE
lgpl           (gnu )?lgpl
lppl           latex project public LICENSE
mit            mit (licence|LICENSEd|style LICENSE)
mit            expat LICENSE
mit            licencia mit
mit-0          mit no attribution( LICENSE)?
mpl            mozilla public LICENSE
ms-pl          microsoft public LICENSE
ms-rl          microsoft reciprocal LICENSE
ncsa           ncsa open source LICENSE
odbl-1.0       open (data commons open )?database LICENSE
odc-by-1.0     open data commons attribution LICENSE
ofl-1.1        (sil )?open font LICENSE
ogl-uk         open government LICENSE
openssl        openssl LICENSE
pddl-1.0       public domain dedication and LICENSE
php            php LICENSE
postgresql     postgresql LICENSE
psf-2.0        python software foundation LICENSE
public-domain  (in|into|to) the public domain
public-domain  gemeinfrei
public-domain  dans le domaine public
public-domain  (de|al|en el) dominio público
sspl-1.0       server side public LICENSE
unlicense      the unlicense
w3c            w3c (software|document) (and document )?(notice and )?LICENSE
wtfpl          wtfpl
x11            x11 LICENSE
zlib           zlib (libpng )?LICENSE
non-commercial for non ?commercial (use|purposes) only
non-commercial for personal use only
proprietary    all rights reserved
proprietary    alle rechte vorbehalten
proprietary    alle rechten voorbehouden
proprietary    tous droits réservés
proprietary    todos los derechos reservados
proprietary    todos os direitos reservados
proprietary    tutti i diritti (sono )?riservati
proprietary    end user LICENSE agreement
proprietary    proprietary and confidential
"""

RULES = (
    *_parse_rules(5, 0.0, _NEGATION_RULES),
    *_parse_rules(4, 1.0, _SPDX_TAG_RULES),
    *_parse_rules(3, 0.95, _PASSAGE_RULES),
    *_parse_rules(3, 0.9, _URL_RULES),
    *_parse_rules(2, 0.85, _VERSION_RULES),
    *_parse_rules(1, 0.7, _BASE_PHRASE_RULES, is_base=True),
    *_parse_rules(1, 0.6, _NAME_RULES),
)
