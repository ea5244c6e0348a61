from scholarflow.cli import main

main()
