from crawlshelf.cli import main
from crawlshelf.jobs import discover_jobs
from crawlshelf.llm import jobs

main(jobs=discover_jobs(jobs))
