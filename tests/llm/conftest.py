import os
import time
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def left_shuffles(spark):
    """Which shuffle files a call leaves behind; they are deleted in the background, so it waits for that a little."""
    def left(call):
        folders = [Path(f.getPath()) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
        files = lambda: {f.name for folder in folders for f in folder.glob("*/shuffle_*.data")}
        before = files()
        call()
        until = time.monotonic() + 5
        while files() - before and time.monotonic() < until:
            time.sleep(0.1)
        return files() - before

    return left
