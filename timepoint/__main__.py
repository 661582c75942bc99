from timepoint.cli import main

main()
