"""Jobs that process the files installers store on workstations."""
