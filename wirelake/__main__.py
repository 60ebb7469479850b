from wirelake.cli import main

main()
