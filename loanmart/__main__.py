from loanmart.cli import main

main()
