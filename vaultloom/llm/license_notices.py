"""Reference phrases for detecting common licenses: short notices and excerpts from standard license headers."""

_VERBS = ("Licensed", "Released", "Distributed")
# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _license_phrases(name: str) -> list[str]:
    return [f"{verb} under {name}" for verb in _VERBS]


def _gnu_notices(name: str, version: str) -> list[str]:
    return [
        *_license_phrases(f"the GNU {name}, version {version}"),
        f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
        f"Software Foundation, either version {version} of the License",
    ]


# Keyed by SPDX identifier where one exists.
NOTICES = {
    "MIT": [
        *_license_phrases("the MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": _license_phrases("the Apache License, Version 2.0"),
    "BSD": [
        *_license_phrases("the BSD License"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        *_license_phrases("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    **{
        f"CC-{abbreviation}-4.0": [
            *_license_phrases(f"CC {abbreviation} 4.0"),
            f"Creative Commons {full_name} 4.0 International",
        ]
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": [*_license_phrases("CC0 1.0"), "CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}
