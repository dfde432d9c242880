from searchlens.cli import main

raise SystemExit(main())
