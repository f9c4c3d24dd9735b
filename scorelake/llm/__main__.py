"""Run one corpus operator over a data folder."""

from argparse import ArgumentParser

from scorelake.cli import add_queries, run_command
from scorelake.llm.queries import QUERIES

if __name__ == "__main__":
    parser = ArgumentParser(prog="scorelake.llm", description=__doc__)
    add_queries(parser, QUERIES)
    run_command(parser)
