from shelfmark.cli import main
from shelfmark.llm import jobs

main(modules=[jobs])
