"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. `tolerance` is the fraction of its words that may differ in a match."""

    label: str
    text: str
    tolerance: float = 0.0


# License names.
NAME_TEMPLATES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Short markers for other licensing terms.
MARKER_TEMPLATES = (
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("mpl", "Mozilla Public License"),
    Template("rights-reserved", "All rights reserved"),
)

# Opening sentences of standard license notices, fuzzy-matched because they are often slightly reworded.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.2,
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.2,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.2,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.2,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.2,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.2,
    ),
)

TEMPLATES = NAME_TEMPLATES + MARKER_TEMPLATES + NOTICE_TEMPLATES
