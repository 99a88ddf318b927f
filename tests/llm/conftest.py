"""Use fewer shuffle partitions to speed up the corpus operators, which run many small stages."""

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
