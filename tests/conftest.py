import os

import pytest

from tickertide.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(checkpoints),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_views():
    import duckdb

    def connect(folder: str):
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in ["coins", "exchange_listings", "tweet_stream", "change_stream", "kline_responses",
                  "chart_responses", "scored_tweets", "labelled_posts"]:
            con.sql(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
        return con
    return connect
