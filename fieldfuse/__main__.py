from fieldfuse.cli import main

main()
