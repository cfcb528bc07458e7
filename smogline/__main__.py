from smogline.cli import main

main()
