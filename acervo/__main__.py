from acervo.cli import main

main()
