"""The corpus jobs as subcommands of ``python -m desktriage.llm``."""

from desktriage import cli
from desktriage.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs], prog="desktriage.llm")
