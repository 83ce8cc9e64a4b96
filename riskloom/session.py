"""Start a Spark session and submit independent jobs to it concurrently."""

import pickle
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state is kept per loan and request and can exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "riskloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, applying any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item in a thread pool and return the results in input order.

    The threads only submit jobs. They inherit the caller's job group, tags and scheduler pool.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)


def submit_action(action: Callable[..., Result], *args: object) -> Future[Result]:
    """Run a Spark action in a background thread and return its future without blocking."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(
        inheritable_thread_target(SparkSession.active())(action), *args
    )
    pool.shutdown(wait=False)
    return future


def map_in_tasks(func: Callable[[Item], Result], items: Sequence[Item]) -> list[Result]:
    """Run one Spark task per item and collect the results, which must fit in driver memory."""
    return (
        SparkSession.active()
        .sparkContext.parallelize(items, len(items))
        .map(func)
        .collect()
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package on the Python workers."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes an object together with its class definition using cloudpickle."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        buffers = []
        payload = cloudpickle.dumps(
            self.value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)
