"""Standard notices for common license families, and training examples generated from them."""

import random
import re
from collections.abc import Iterator, Mapping, Sequence

from tuneprep.defaults import SEED

UNKNOWN = "unknown"

# Per family: common one-line notices, the SPDX tag, and distinctive sentences from the license.
NOTICES: Mapping[str, Sequence[str]] = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Distributed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced or transmitted in any form without the "
        "prior written permission of the publisher.",
    ),
}

# Synthetic sentences that share vocabulary with the notices but belong to none of the families.
HARD_NEGATIVES = (
    "Licensed under the terms in the accompanying file.",
    "Released under a custom license, version 2.0.",
    "This work is licensed under the Example Community License, version 3.",
    "Distributed under the Example Public License, version 1.0.",
    "SPDX-License-Identifier: LicenseRef-Other",
    "This project is licensed under the terms of the vendor license.",
    "You may not use a vehicle without a license, and a copy must be kept in it.",
    "The general public may use the library free of charge.",
    "Version 4.0 of the software was released with new documentation files.",
    "The source code of this program was published by a foundation.",
    "Students at MIT can obtain permission to use the international reading room.",
    "The Apache server and the Mozilla browser both run on GNU and BSD systems.",
    "All seats are reserved, and human rights are the subject of the following talk.",
    "Any person can modify the form, provided that the conditions are met.",
    "The house of commons debated creative work in the public interest.",
    "Register a domain, then sell or distribute the publication in binary form.",
)

_LEAD_INS = (
    "Copyright 2020 The Authors.",
    "Note:",
    "The code is",
    "This text is",
    "Content:",
)
_VERBS = ("Licensed", "Released", "Distributed", "Available", "Published")
_MIN_EXCERPT_WORDS = 10


def generate_example_paragraphs(
    notices: Mapping[str, Sequence[str]] = NOTICES,
    num_variants: int = 16,
    seed: int = SEED,
) -> Iterator[dict[str, str]]:
    """Yield ``text`` and ``family`` for each notice and hard negative, plus augmented variants.

    Each word in the notices is also yielded on its own and labeled unknown, because a single word
    is weak evidence: "mit" is German for "with".
    """
    rng = random.Random(seed)
    for family, texts in {**notices, UNKNOWN: HARD_NEGATIVES}.items():
        for text in texts:
            yield {"text": text, "family": family}
            for _ in range(num_variants):
                yield {"text": _augment_notice(text.split(), rng), "family": family}
    combined_text = " ".join(
        text for texts in notices.values() for text in texts
    ).lower()
    for word in sorted(set(re.findall(r"\w+", combined_text))):
        yield from ({"text": word + suffix, "family": UNKNOWN} for suffix in ".,!?")


def _augment_notice(words: list[str], rng: random.Random) -> str:
    """Randomly replace the leading verb, crop a long notice, and add a filler word or prefix."""
    if words[0] in _VERBS:
        words[0] = rng.choice(_VERBS)
    if len(words) > _MIN_EXCERPT_WORDS:
        max_trim = (len(words) - _MIN_EXCERPT_WORDS) // 2
        words = words[
            rng.randint(0, max_trim) : len(words) - rng.randint(0, max_trim // 2)
        ]
    if rng.random() < 0.3:
        words.insert(
            rng.randint(0, len(words)), rng.choice(("also", "here", "see", "new"))
        )
    if rng.random() < 0.4:
        words.insert(0, rng.choice(_LEAD_INS))
    return " ".join(words)
