"""Notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A notice template for the licence ``label``. A match requires all ``key_phrases`` intact."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Licence family names. Every occurrence is reported, whether or not it is part of a notice.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    key_phrases = (name, f"version {version}")
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name}"
        f" as published by the Free Software Foundation, either version {version} of the License"
    )
    short_form = f"licensed under the {name}, version {version}"
    return [Notice(label, header, key_phrases), Notice(label, short_form, key_phrases)]


def _creative_commons_notices(variant: str, name: str) -> list[Notice]:
    label = f"cc-{variant}-4.0"
    return [
        Notice(label, f"licensed under CC {variant} 4.0", (f"CC {variant} 4.0",)),
        Notice(
            label,
            f"licensed under a Creative Commons {name} 4.0 International License",
            (f"Creative Commons {name} 4.0",),
        ),
    ]


# Standard headers, opening clauses and one-line forms of common licences, labelled with the
# lowercase SPDX identifier where one exists.
NOTICES = (
    Notice("mit", "released under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    *_gnu_notices("gpl-2.0", "GNU General Public License", "2"),
    *_gnu_notices("gpl-3.0", "GNU General Public License", "3"),
    *_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_notices("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_notices("agpl-3.0", "GNU Affero General Public License", "3"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    *_creative_commons_notices("by", "Attribution"),
    *_creative_commons_notices("by-sa", "Attribution-ShareAlike"),
    *_creative_commons_notices("by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_notices("by-nc", "Attribution-NonCommercial"),
    *_creative_commons_notices("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_notices("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Notice("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
