from lipomix.llm.cli import main

main()
