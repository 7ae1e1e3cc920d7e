from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from rollbook.operators import skew
from rollbook.sources.store import ParquetStore
from tests.support import CLUSTER_LIKE_SETTINGS

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a fractional-hour UTC offset to catch time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(key: str, value: object) -> None:
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session", autouse=True)
def small_keys_can_be_hot() -> Iterator[None]:
    """Remove the hot-key row minimum, as test tables are too small to trigger skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 0)
        yield


@pytest.fixture
def like_a_cluster(configure: Callable[[str, object], None]) -> None:
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def target(spark: SparkSession, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "target"))
