from filingforge.cli import main

raise SystemExit(main())
