from lipomix.cli import main

main()
