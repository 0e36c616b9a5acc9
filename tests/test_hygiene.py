"""Library hygiene and empty inputs."""

import os
from rowmill.operators import traffic as T

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_library_and_tests_stand_alone():
    banned = ("from _checks", "import _checks", "import __spark_entry__", "from __spark_entry__")
    for folder in ("rowmill", "tests"):
        for dirpath, _, files in os.walk(os.path.join(ROOT, folder)):
            for name in files:
                if name.endswith(".py") and name != os.path.basename(__file__):
                    text = open(os.path.join(dirpath, name), encoding="utf-8").read()
                    assert not any(b in text for b in banned), name
