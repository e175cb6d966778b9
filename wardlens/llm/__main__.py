from wardlens.llm.cli import main

main()
