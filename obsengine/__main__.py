"""`python -m obsengine <off|training|on> <observations> <base> [<allow-list>]`."""

from obsengine.plans.launcher import main

if __name__ == "__main__":
    main()
