"""Built-in license templates, as (label, template) pairs in the markup of :mod:`token_automata`."""

# License names on their own. A matching text may only mention the license rather than apply it.
MENTIONS = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GRANTED_UNDER = "[This <work 1-3> is] (licensed|released|distributed|available|published) under [the terms of] [the|a]"


def _build_gnu_templates(
    family: str, name: str, major: int, minor: int = 0
) -> list[tuple[str, str]]:
    label = f"{family}-{major}.{minor}"
    version = f"{major}.{minor}" if minor else f"{major}[.0]"
    header = f"""[This <work 1-3>] is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} as published by the Free Software Foundation, [either] version {version} [of the License]
        [, or at your option any later version]."""
    return [
        (label, header),
        (
            label,
            f"{_GRANTED_UNDER} GNU {name}, (version {version}|v{version}) [or later].",
        ),
    ]


def _build_creative_commons_template(code: str, name: str) -> tuple[str, str]:
    return (
        f"cc-{code}-4.0",
        f"{_GRANTED_UNDER} (CC {code}|Creative Commons {name}) 4.0 [International] [License].",
    )


# Standard notices and grants that apply a license. Labels are lowercase SPDX identifiers,
# except for "mit-notice", because "mit" is already used in MENTIONS.
NOTICES = (
    ("mit-notice", f"{_GRANTED_UNDER} MIT (License|Licence)."),
    (
        "mit-notice",
        """[Copyright <holder 1-20>] Permission is hereby granted, free of charge, to any person obtaining a copy of
        <work 2-12> to deal in the (Software|Materials) without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the (Software|Materials),
        and to permit persons to whom the (Software is|Materials are) furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [including the next paragraph] shall be
        included in all copies or substantial portions of the (Software|Materials).""",
    ),
    (
        "apache-2.0",
        f"""{_GRANTED_UNDER} Apache License, [Version] 2.0 [the "License"]
        [; you may not use this <work 1-3> except in compliance with the License].""",
    ),
    *_build_gnu_templates("gpl", "General Public License", 2),
    *_build_gnu_templates("gpl", "General Public License", 3),
    *_build_gnu_templates("lgpl", "Lesser General Public License", 2, 1),
    *_build_gnu_templates("lgpl", "Lesser General Public License", 3),
    *_build_gnu_templates("agpl", "Affero General Public License", 3),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, (v.|version) 2.0.",
    ),
    (
        "isc",
        """[Copyright <holder 1-20>] Permission to use, copy, modify, and[/or] distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    ),
    (
        "bsd-3-clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <bullet 0-1> Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. <bullet 0-1> Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. <bullet 0-1> Neither the name of <holder 1-12> nor the
        names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", f"{_GRANTED_UNDER} [Creative Commons] CC0 [1.0] [Universal]."),
    _build_creative_commons_template("by", "Attribution"),
    _build_creative_commons_template("by-sa", "Attribution-ShareAlike"),
    _build_creative_commons_template("by-nd", "Attribution-NoDerivatives"),
    _build_creative_commons_template("by-nc", "Attribution-NonCommercial"),
    _build_creative_commons_template(
        "by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    _build_creative_commons_template(
        "by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
)
