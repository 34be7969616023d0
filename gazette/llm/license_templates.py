"""License texts and the notices by which works usually name their license, by SPDX identifier.

Whole texts lie in ``license_texts/``. Words between tildes tell a license from its neighbours,
such as a version number: a place that lacks one of them is not that license.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).with_name("license_texts")

#: Names of the licenses whose notices differ in the version only.
VERSIONED = {
    "GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU ~Lesser~ General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU ~Affero~ General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "EUPL": ("European Union Public License", ("1.1", "1.2")),
}
NAMED = {"MIT": "~MIT~", "BSD-2-Clause": "BSD ~2~ Clause", "BSD-3-Clause": "BSD ~3~ Clause", "ISC": "~ISC~", "Zlib": "~zlib~", "BSL-1.0": "~Boost~ Software"}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-~ShareAlike~", "BY-ND": "Attribution-~NoDerivatives~", "BY-NC": "Attribution-~NonCommercial~",
    "BY-NC-SA": "Attribution-~NonCommercial~-~ShareAlike~", "BY-NC-ND": "Attribution-~NonCommercial~-~NoDerivatives~",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _notices() -> list[tuple[str, str]]:
    found = []
    for short, (name, versions) in VERSIONED.items():
        for version in versions:
            said = f"~{version.removesuffix('.0')}~" if name.startswith("GNU") else f"~{version}~"
            found += [(f"{short}-{version}", text) for text in (
                f"licensed under the {name}, Version {said}",
                f"This work is licensed under the {name}, version {said}",
                f"subject to the terms of the {name}, v. {said}",
                f"under the terms of the {name} as published by the Free Software Foundation; either version {said} of the License, "
                "or (at your option) any later version",
                f"under the terms of the {name} version {said} as published by the Free Software Foundation")]
    for license, name in NAMED.items():
        found += [(license, f"Released under the {name} License"), (license, f"Licensed under the {name} License")]
    for code, name in CREATIVE_COMMONS.items():
        for version, kind in CREATIVE_COMMONS_VERSIONS.items():
            marked = "-".join(f"~{part}~" for part in code.split("-"))
            found += [(f"CC-{code}-{version}", f"Licensed under CC {marked} ~{version}~"),
                      (f"CC-{code}-{version}", f"licensed under a Creative Commons {name} ~{version}~ {kind} License")]
    return found


def _affero(general: str) -> str:
    """The Affero license is the general one with its own name and a thirteenth section on use over a network."""
    before, section = general.split("13. Use with the GNU Affero General Public License.")
    after = section[section.index("14. Revised Versions"):]
    own = """13. ~Remote~ Network Interaction; Use with the GNU General Public License.
        Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
        interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
        Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
        standard or customary means of facilitating copying of software. """
    return before.replace("GNU General", "GNU Affero General") + own + after.replace("GNU General", "GNU Affero General")


def license_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all known texts and notices."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    return [*texts.items(), ("AGPL-3.0", _affero(texts["GPL-3.0"])), *_notices()]
