from cuadre.cli import main

main()
