"""Scoring with a saved model, as a program of its own.

    python -m vitalflow.plans.score MODEL ROWS PREDICTIONS [MASTER]

reads unlabelled feature rows (Parquet), fills gaps with the model's own medians and writes
each row's key and predicted risk level. It can equally be handed to ``spark-submit``. Started
by a running job, it works on that job's executors and so never waits for others to become free.
"""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark import SparkConf, SparkContext
from pyspark.java_gateway import launch_gateway
from pyspark.sql import SparkSession

from vitalflow.operators import model
from vitalflow.session import build_session


def score_rows(spark: SparkSession, model_path: str, rows_path: str, predictions_path: str) -> None:
    """Predict the level of every row at ``rows_path`` and write the predictions."""
    rows = spark.read.parquet(rows_path)
    predicted = model.predict(model.load_model(model_path), rows, ["subject_id", "date", "entry_id"])
    predicted.write.mode("overwrite").parquet(predictions_path)


def start(spark: SparkSession, model_path: str, rows_path: str, predictions_path: str) -> None:
    """Run this program in a new process, as part of the session's running application, and wait for it.

    A second application would need executors of its own, for which a fully used cluster lets it
    wait until this one ends.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    gateway = spark.sparkContext._gateway.gateway_parameters
    env = os.environ | {
        "PYTHONPATH": os.pathsep.join([package_root, *filter(None, [os.environ.get("PYTHONPATH")])]),
        "PYSPARK_GATEWAY_PORT": str(gateway.port), "PYSPARK_GATEWAY_SECRET": gateway.auth_token}
    subprocess.run([sys.executable, "-m", "vitalflow.plans.score", model_path, rows_path, predictions_path],
                   check=True, env=env)


def joined_session() -> SparkSession:
    """A session on the application whose gateway the environment names."""
    gateway = launch_gateway()
    jvm = gateway.jvm
    running = jvm.org.apache.spark.api.java.JavaSparkContext(jvm.org.apache.spark.SparkContext.getOrCreate())
    conf = SparkConf(_jvm=jvm, _jconf=running.getConf())
    return SparkSession(SparkContext(gateway=gateway, jsc=running, conf=conf))


if __name__ == "__main__":
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # The application belongs to the process that started it, which also ends it.
        score_rows(joined_session(), *sys.argv[1:4])
    else:
        session = build_session(*sys.argv[4:5], app="vitalflow-score")
        score_rows(session, *sys.argv[1:4])
        session.stop()
