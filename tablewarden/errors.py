"""Exceptions that abort a job. Per-project and per-request errors are reported as rows instead."""


class GovernanceError(Exception):
    """Base class for errors raised by this library."""


class UnknownIdentityError(GovernanceError):
    """Access rules reference a user, role or group that does not exist in the warehouse."""


class UnsupportedColumnTypeError(GovernanceError):
    """A column requires masking, but no mask supports its data type."""


class NothingToMaskError(GovernanceError):
    """Masking was requested for a table, but its project's rules list none of its columns."""


class MaskPolicyError(GovernanceError):
    """A masking policy is unknown, already registered or incompatible with the column's type."""


class UnfinishedRunError(GovernanceError):
    """An earlier configure run changed the stored state but has not written its scripts yet."""


class MissingCheckpointFolderError(GovernanceError):
    """The session runs on a cluster without a checkpoint directory shared by all executors."""


class ExposedVersionsError(GovernanceError):
    """A masked copy is up to date, but the superseded versions in `paths` expose unmasked values.

    Jobs never delete the output of other runs. Delete these folders once they have no readers.
    """

    def __init__(self, paths: list[str]) -> None:
        super().__init__(
            "the copy is up to date, but these superseded versions hold raw values of columns "
            f"that are masked now and must be removed: {', '.join(paths)}"
        )
        self.paths = paths
