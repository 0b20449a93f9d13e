"""Where the table sets for the tests lie."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
