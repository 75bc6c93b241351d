from serpsmith.cli import main

raise SystemExit(main())
