"""Test the license classifier on synthetic, held-out notices."""

import numpy as np
import pytest

from tests.llm.corpus import documents, assign_doc_ids
from tests.support.compare import to_tuples
from tuneprep.llm import logistic, queries
from tuneprep.llm.licenses import scan_licenses, train_license_model

UNSEEN_NOTICES = {
    "Our plugin is made available under the MIT License, so enjoy it.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy": "mit",
    "Copyright 2031 Example Ltd, LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "apache",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "You can share it under the terms of the GNU General Public License, version 2.": "gpl",
    "The bindings come under the GNU Lesser General Public License.": "lgpl",
    "Our server code is covered by the GNU Affero General Public License.": "agpl",
    "These files are subject to the Mozilla Public License, v. 2.0.": "mpl",
    "Photos are licensed under a Creative Commons Attribution 4.0 licence.": "cc-by",
    "Articles are licensed under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Slides are shared under CC BY-NC-SA 4.0": "cc-by-nc",
    "(c) 1999 Example Press - all rights reserved": "proprietary",
    "She lost her driving license in the general confusion.": "unknown",
    "Er geht mit dem Hund spazieren.": "unknown",
    "The Apache people have fought for their rights.": "unknown",
    "Licensed under the Imaginary Widget License, version 7.": "unknown",
    "Version 2.0 of our software is now open to the public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_calibration_corrects_overconfidence_and_bias():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(3, 20_000))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=0)
    assert logistic.calibrate(2 * logits - [[2], [0], [0]], labels, 0) == pytest.approx(
        (0.5, 1)
    )
