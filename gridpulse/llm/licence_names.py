"""How licences are called: every usual spelling of each name, with its versions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

#: Licences without versions, or known by one, and their names. The word "License" may follow each.
PLAIN = {
    "0BSD": "0BSD|BSD Zero Clause|Zero Clause BSD|Free Public License 1.0.0",
    "BSD": "BSD|BSD style",
    "BSD-2-Clause": "BSD 2-Clause|2-Clause BSD|Two-Clause BSD|BSD Two-Clause|Simplified BSD|BSD 2-Clause Simplified|BSD 2-Clause \"Simplified\"|FreeBSD|BSD-2",
    "BSD-3-Clause": "BSD 3-Clause|3-Clause BSD|Three-Clause BSD|BSD Three-Clause|New BSD|Modified BSD|Revised BSD|BSD 3-Clause New or Revised|BSD-3",
    "BSD-4-Clause": "BSD 4-Clause|4-Clause BSD|Four-Clause BSD|BSD Four-Clause|Original BSD|Old BSD|BSD 4-Clause Original or Old",
    "ISC": "ISC",
    "MIT": "MIT|Expat|MIT Expat|Expat MIT|MIT X11|MIT/X11",
    "MIT-0": "MIT-0|MIT No Attribution",
    "Unlicense": "Unlicense",
    "WTFPL": "WTFPL|WTFPL 2|WTFPLv2|WTFPL version 2|Do What The Fuck You Want To Public",
    "Zlib": "zlib|zlib/libpng",
}
#: Licences with versions: their names, then the versions.
VERSIONED = {
    "AGPL": ("AGPL|GNU AGPL|Affero GPL|GNU Affero GPL|GNU Affero General Public|Affero General Public", "1.0 3.0"),
    "Apache": ("Apache|Apache Software|Apache Public|ASL", "1.0 1.1 2.0"),
    "Artistic": ("Artistic|Perl Artistic", "1.0 2.0"),
    "BSL": ("Boost|Boost Software|BSL", "1.0"),
    "CC0": ("CC0|CC-Zero|Creative Commons Zero|Creative Commons CC0|CC0 Universal", "1.0"),
    "CDDL": ("CDDL|Common Development and Distribution", "1.0 1.1"),
    "EPL": ("EPL|Eclipse|Eclipse Public", "1.0 2.0"),
    "EUPL": ("EUPL|European Union Public", "1.0 1.1 1.2"),
    "GFDL": ("GFDL|GNU FDL|FDL|GNU Free Documentation|Free Documentation", "1.1 1.2 1.3"),
    "GPL": ("GPL|GNU GPL|GNU General Public|General Public|GNU Public", "1.0 2.0 3.0"),
    "LGPL": (
        "LGPL|GNU LGPL|Lesser GPL|GNU Lesser GPL|GNU Lesser General Public|Lesser General Public|GNU Library General Public|Library General Public",
        "2.0 2.1 3.0",
    ),
    "MPL": ("MPL|Mozilla|Mozilla Public", "1.0 1.1 2.0"),
    "ODbL": ("ODbL|Open Database|Open Data Commons Open Database", "1.0"),
    "OFL": ("OFL|SIL OFL|SIL Open Font|Open Font", "1.0 1.1"),
    "PSF": ("PSF|PSFL|Python Software Foundation|Python", "2.0"),
}
CC_WORDS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non Commercial"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"],
}
CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
LATER = ["", " only", " or later", " or newer", " or any later version", " or (at your option) any later version"]


def _spelled(licence: str, names: list[str], versions: str, after: list[str]) -> Iterator[tuple[str, str]]:
    """A name without a version stands for the licence as a whole."""
    for name, word in product(names, ("", " License")):
        yield licence, name + word
        for version in versions.split():
            own = f"{licence}-{version}"
            for number in {version, version.removesuffix(".0")}:
                yield own, f"version {number} of the {name}{word}"
                for between, end in product((" ", "", "v", " v", " version "), after):
                    yield own, f"{name}{word}{between}{number}{end}"


def licence_names() -> Iterator[tuple[str, str]]:
    """Pairs of licence and name. A last word "License" is left to the reader of the names."""
    for licence, names in PLAIN.items():
        yield from ((licence, name) for name in names.split("|"))
    for licence, (names, versions) in VERSIONED.items():
        after = LATER if licence.endswith("GPL") or licence == "GFDL" else ["", " Universal"] if licence == "CC0" else [""]
        yield from _spelled(licence, names.split("|"), versions, after)
    for kind in CC_KINDS:
        long = [f"Creative Commons {' '.join(words)}" for words in product(*(CC_WORDS[k] for k in kind.split("-")))]
        names = [f"CC {kind}", f"Creative Commons {kind}", f"Creative Commons CC {kind}", *long]
        after = ["", " International", " Unported", " Generic"]
        yield from _spelled(f"CC-{kind}", names, "1.0 2.0 2.5 3.0 4.0", after)
        for name, version, where in product(long, ("1.0", "2.0", "2.5", "3.0", "4.0"), after):
            yield f"CC-{kind}-{version}", f"{name} {version}{where} License (CC {kind} {version})"
