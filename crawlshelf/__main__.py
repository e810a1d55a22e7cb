from crawlshelf.cli import main

main()
