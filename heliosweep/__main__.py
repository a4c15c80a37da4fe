from heliosweep.cli import main

main()
