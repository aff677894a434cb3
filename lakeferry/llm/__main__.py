"""Run a corpus job on a folder of tables, and save its result as Parquet."""

import argparse

from lakeferry.llm.jobs import JOBS
from lakeferry.session import build_session

parser = argparse.ArgumentParser(prog="python -m lakeferry.llm", description=__doc__)
parser.add_argument("job", choices=JOBS)
parser.add_argument("data_dir", help="folder of the input tables")
parser.add_argument("result_dir", help="new folder to save the result in")
parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
options = parser.parse_args()
JOBS[options.job](build_session(options.master), options.data_dir).write.parquet(
    options.result_dir
)
